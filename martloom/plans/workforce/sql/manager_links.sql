SELECT DISTINCT ON (employee_id) employee_id, manager_employee_id
FROM ${employee_job_events} WHERE employee_id IS NOT NULL ORDER BY effective_date DESC NULLS LAST
