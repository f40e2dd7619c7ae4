WITH keyed (table_name, key, raw_sk, load_ts) AS (
    SELECT 'employees_raw', [employee_id], raw_sk, load_ts FROM employees_raw
    UNION ALL SELECT 'departments_raw', [department_id], raw_sk, load_ts FROM departments_raw
    UNION ALL SELECT 'jobs_raw', [job_id], raw_sk, load_ts FROM jobs_raw
    UNION ALL SELECT 'employee_job_events_raw', [employee_id, effective_date::VARCHAR], raw_sk, load_ts
              FROM employee_job_events_raw
    UNION ALL SELECT 'compensation_events_raw', [employee_id, effective_date::VARCHAR], raw_sk, load_ts
              FROM compensation_events_raw
    UNION ALL SELECT 'budget_items_raw', [budget_id], raw_sk, load_ts FROM budget_items_raw
    UNION ALL SELECT 'cost_centers_raw', [cost_center_id], raw_sk, load_ts FROM cost_centers_raw
    UNION ALL SELECT 'gl_accounts_raw', [account_id], raw_sk, load_ts FROM gl_accounts_raw
    UNION ALL SELECT 'date_dimension_raw', [date_key::VARCHAR], raw_sk, load_ts
              FROM date_dimension_raw
    UNION ALL SELECT 'country_codes_raw', [country_code_iso2], raw_sk, load_ts FROM country_codes_raw
    UNION ALL SELECT 'currency_rates_raw', [rate_date::VARCHAR, base_currency, target_currency], raw_sk, load_ts
              FROM currency_rates_raw
), names AS (
    SELECT unnest(['employees', 'departments', 'jobs', 'employee_job_events', 'compensation_events', 'budget_items',
                   'cost_centers', 'gl_accounts', 'date_dimension', 'country_codes', 'currency_rates'])
           || '_raw' AS table_name
)
SELECT table_name, count(raw_sk) AS row_count, count(raw_sk) - count(DISTINCT raw_sk) AS replayed_rows,
       count(DISTINCT key) AS key_count, ifnull(max(key_rows), 0) AS max_rows_per_key,
       count() FILTER (list_count(key) < len(key)) AS null_key_rows, max(load_ts) AS last_load_ts
FROM names LEFT JOIN (SELECT *, count() OVER (PARTITION BY table_name, key) AS key_rows FROM keyed) USING (table_name)
GROUP BY ALL
