SELECT rank() OVER (ORDER BY job_id NULLS LAST) AS job_key,
       * EXCLUDE (valid_from, valid_to, is_current, src_updated_at, load_ts)
FROM ${jobs_current}
