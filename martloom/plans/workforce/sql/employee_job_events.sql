SELECT DISTINCT ON (employee_id, effective_date)
       * EXCLUDE (raw_sk, raw_row_id) REPLACE (upper(location_code) AS location_code, upper(event_type) AS event_type)
FROM employee_job_events_raw
ORDER BY src_updated_at DESC NULLS FIRST, load_ts DESC NULLS FIRST, raw_row_id DESC NULLS FIRST, raw_sk DESC
