SELECT year(entered.valid_from) AS move_year, quit.business_unit AS from_business_unit,
       entered.business_unit AS to_business_unit, count() AS move_count,
       count(DISTINCT quit.employee_id) AS employee_count
FROM ${employee_job_history} quit
JOIN ${employee_job_history} entered
    ON entered.employee_id = quit.employee_id AND entered.valid_from - 1 = quit.valid_to
WHERE quit.valid_from IS NOT NULL AND quit.department_id <> entered.department_id
GROUP BY ALL
