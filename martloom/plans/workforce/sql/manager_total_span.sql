WITH RECURSIVE below AS (
    SELECT employee_id AS boss, employee_id, 0::BIGINT AS steps FROM ${reporting_chain} WHERE chain_status <> 'CYCLE'
    UNION ALL
    SELECT boss, l.employee_id, steps + 1 FROM below JOIN ${manager_links} l
           ON l.manager_employee_id = below.employee_id
)
SELECT boss AS manager_employee_id, count() FILTER (steps = 1) AS direct_reports, count() AS total_reports,
       count() FILTER (is_active) AS active_reports, max(steps) AS levels_below
FROM below LEFT JOIN ${employees_current} USING (employee_id)
WHERE steps > 0 GROUP BY ALL
