SELECT load_ts::DATE AS load_date, count() AS row_count, count() - count(src_updated_at) AS untimed_rows,
       count() FILTER (load_ts > src_updated_at + INTERVAL 24 HOUR) AS late_rows,
       floor(max(epoch_us(load_ts) - epoch_us(src_updated_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM employee_job_events_raw GROUP BY ALL
