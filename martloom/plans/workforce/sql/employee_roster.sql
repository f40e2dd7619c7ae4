SELECT employee_id, employee_name, department_name, job_title, manager_name, location_code, employment_type,
       salary_amount, bonus_target_pct, currency_code, current_job_start_date, current_salary_effective_date
FROM (SELECT *, COLUMNS('^current_(.*)') AS "\1" FROM ${active_employees})
