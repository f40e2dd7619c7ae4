SELECT department_name, job_family, count() AS employee_count,
       avg(salary_amount) AS avg_salary, min(salary_amount) AS min_salary, max(salary_amount) AS max_salary
FROM (SELECT COLUMNS('^current_(.*)') AS "\1" FROM ${active_employees}) GROUP BY ALL
