SELECT current_department_name AS department_name, avg(DATE '2024-01-01' - hire_date) AS avg_tenure_days,
       count() AS employee_count
FROM ${active_employees} GROUP BY ALL
