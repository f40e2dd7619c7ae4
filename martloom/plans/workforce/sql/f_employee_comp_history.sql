SELECT rank() OVER (ORDER BY spell.employee_id NULLS LAST, valid_from NULLS LAST) AS employee_comp_history_key,
       employee_key, department_key, job_key, spell.* EXCLUDE (first_name, last_name)
FROM ${employee_comp_history} spell LEFT JOIN ${d_employee_current} USING (employee_id)
