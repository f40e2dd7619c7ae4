WITH versions_then AS (
    SELECT employee_id, is_active, change_ts AS valid_from,
           lead(change_ts - INTERVAL 1 SECOND, 1, TIMESTAMP '9999-12-31')
               OVER (PARTITION BY employee_id ORDER BY place) AS valid_to
    FROM ${employees_known_at_close} WHERE is_change
), versions AS (
    SELECT true AS is_then, * FROM versions_then
    UNION ALL SELECT false, employee_id, is_active, valid_from, valid_to FROM ${gapless_employee_versions}
), posts AS (
    SELECT DISTINCT ON (is_then, employee_id) *
    FROM (SELECT true AS is_then, * FROM employee_job_events_raw WHERE (load_ts >= '2023-01-01') IS NOT TRUE
          UNION ALL SELECT false, * FROM employee_job_events_raw)
    WHERE effective_date <= '2022-12-31'
    ORDER BY effective_date DESC, src_updated_at DESC NULLS FIRST, load_ts DESC NULLS FIRST,
             raw_row_id DESC NULLS FIRST, raw_sk DESC
)
SELECT department_id, count() FILTER (is_then) AS reported_headcount,
       count() FILTER (NOT is_then) AS restated_headcount,
       restated_headcount - reported_headcount AS headcount_change
FROM versions LEFT JOIN posts USING (is_then, employee_id)
WHERE is_active AND employee_id IS NOT NULL AND TIMESTAMP '2022-12-31' BETWEEN valid_from AND valid_to
GROUP BY department_id
