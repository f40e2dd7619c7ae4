-- For every id and day that an event names: the version in force then, or at the start of its history.
WITH asked (entity, id, day) AS (
    SELECT 'employee', unnest([employee_id, manager_employee_id]), effective_date FROM employee_job_events_raw
    UNION SELECT 'department', department_id, effective_date FROM employee_job_events_raw
    UNION SELECT 'job', job_id, effective_date FROM employee_job_events_raw
    UNION SELECT 'employee', employee_id, effective_date FROM compensation_events_raw
)
SELECT entity, id, day, place
FROM asked
JOIN (SELECT *, min(valid_from) OVER (PARTITION BY entity, id) AS began FROM ${version_bounds}) USING (entity, id)
WHERE if(day::TIMESTAMP < began, began, day::TIMESTAMP) BETWEEN valid_from AND valid_to
