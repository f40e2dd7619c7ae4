WITH present AS (
    SELECT employee_id, month_end
    FROM (SELECT DISTINCT last_day(full_date) AS month_end FROM ${date_dimension})
    JOIN ${gapless_employee_versions} ON month_end::TIMESTAMP BETWEEN valid_from AND valid_to
    WHERE is_active AND employee_id IS NOT NULL
)
SELECT month_end, department_id, count() AS active_headcount
FROM present
ASOF LEFT JOIN (FROM ${employee_job_events} WHERE effective_date IS NOT NULL) ev
    ON ev.employee_id = present.employee_id AND month_end >= effective_date
GROUP BY ALL
