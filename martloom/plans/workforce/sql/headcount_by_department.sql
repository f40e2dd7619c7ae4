SELECT current_department_name AS department_name, count() AS active_headcount FROM ${active_employees} GROUP BY ALL
