WITH raw_rows (table_name, load_ts) AS (
    SELECT 'employees_raw', load_ts FROM employees_raw
    UNION ALL SELECT 'departments_raw', load_ts FROM departments_raw
    UNION ALL SELECT 'jobs_raw', load_ts FROM jobs_raw
    UNION ALL SELECT 'employee_job_events_raw', load_ts FROM employee_job_events_raw
    UNION ALL SELECT 'compensation_events_raw', load_ts FROM compensation_events_raw
), spells AS (
    SELECT 'f_employee_job_history', min(ifnull(load_ts, '-infinity')) FROM employee_job_events_raw
    GROUP BY employee_id, effective_date
    UNION ALL
    SELECT 'f_employee_comp_history', min(ifnull(load_ts, '-infinity')) FROM compensation_events_raw
    GROUP BY employee_id, effective_date
), records AS (
    SELECT 'd_employee_current' AS table_name, employee_id AS id, * FROM ${employee_records}
    UNION ALL BY NAME SELECT 'd_department_current' AS table_name, department_id AS id, * FROM ${department_records}
    UNION ALL BY NAME SELECT 'd_job_current' AS table_name, job_id AS id, * FROM ${job_records}
), stages (stage, cutoff) AS (
    VALUES ('snapshot', TIMESTAMP '2023-01-01'),
           ('changed', TIMESTAMP 'infinity'),
           ('restored', TIMESTAMP '2023-01-01')
), delivered AS (
    SELECT DISTINCT ON (stage, table_name, id, change_ts, attr_hash) *
    FROM records JOIN stages ON (load_ts >= cutoff) IS NOT TRUE
    ORDER BY load_ts DESC NULLS FIRST, raw_row_id DESC NULLS FIRST, raw_sk DESC
), live_rows AS (
    SELECT stage, table_name, 1 AS n FROM (FROM raw_rows UNION ALL FROM spells) JOIN stages
           ON (load_ts >= cutoff) IS NOT TRUE
    UNION ALL
    SELECT stage, table_name, 1 FROM delivered
    WINDOW history AS (PARTITION BY stage, table_name, id
                       ORDER BY change_ts NULLS FIRST, load_ts NULLS LAST, raw_row_id NULLS LAST, raw_sk)
    QUALIFY lead(raw_sk) OVER history IS NULL AND lag(attr_hash) OVER history IS DISTINCT FROM attr_hash
    UNION ALL
    SELECT stage, unnest(['employees_raw', 'departments_raw', 'jobs_raw', 'employee_job_events_raw',
                          'compensation_events_raw', 'd_department_current', 'd_job_current', 'd_employee_current',
                          'f_employee_job_history', 'f_employee_comp_history']), 0
    FROM stages
)
SELECT stage, table_name, sum(n)::BIGINT AS row_count FROM live_rows GROUP BY ALL
