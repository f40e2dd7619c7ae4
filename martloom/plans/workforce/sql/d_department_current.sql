SELECT rank() OVER (ORDER BY department_id NULLS LAST) AS department_key,
       * EXCLUDE (valid_from, valid_to, is_current, src_updated_at, load_ts)
FROM ${departments_current}
