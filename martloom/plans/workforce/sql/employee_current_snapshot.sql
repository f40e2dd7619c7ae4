SELECT p.employee_id, p.first_name, p.last_name, p.first_name || ' ' || p.last_name AS employee_name,
       gender, ethnicity, date_of_birth, hire_date, termination_date, employment_status, employment_type, is_active,
       email,
       COLUMNS(job.* EXCLUDE (employee_id, first_name, last_name, employee_name, valid_from, valid_to, event_type,
                              is_current_job)) AS "current_\0",
       job.valid_from AS current_job_start_date,
       COLUMNS('^(salary_amount|bonus_target_pct|currency_code)') AS "current_\0",
       change_reason AS current_salary_change_reason, pay.valid_from AS current_salary_effective_date
FROM ${employees_current} p
LEFT JOIN ${employee_job_history} job ON job.employee_id = p.employee_id AND is_current_job
LEFT JOIN ${employee_comp_history} pay ON pay.employee_id = p.employee_id AND is_current_comp
