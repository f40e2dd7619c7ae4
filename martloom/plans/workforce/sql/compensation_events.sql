SELECT DISTINCT ON (employee_id, effective_date)
       * EXCLUDE (raw_sk, raw_row_id) REPLACE (upper(currency_code) AS currency_code,
           upper(change_reason) AS change_reason)
FROM compensation_events_raw
ORDER BY src_updated_at DESC NULLS FIRST, load_ts DESC NULLS FIRST, raw_row_id DESC NULLS FIRST, raw_sk DESC
