SELECT rank() OVER (ORDER BY employee_id NULLS LAST, valid_from NULLS LAST) AS employee_job_history_key,
       (SELECT employee_key FROM ${d_employee_current} d WHERE d.employee_id = spell.employee_id) AS employee_key,
       (SELECT department_key FROM ${d_department_current} d WHERE d.department_id = spell.department_id)
           AS department_key,
       (SELECT job_key FROM ${d_job_current} d WHERE d.job_id = spell.job_id) AS job_key,
       * EXCLUDE (first_name, last_name)
FROM ${employee_job_history} spell
