SELECT rank() OVER (ORDER BY employee_id NULLS LAST) AS employee_key,
       (SELECT department_key FROM ${d_department_current} WHERE department_id = current_department_id)
           AS department_key,
       (SELECT job_key FROM ${d_job_current} WHERE job_id = current_job_id) AS job_key,
       employee_id, employee_name, * EXCLUDE (employee_id, employee_name), 2024 - year(hire_date) AS years_of_service
FROM ${employee_current_snapshot}
