SELECT * REPLACE (
    left(employee_name, 1) || '****' AS employee_name, left(first_name, 1) || '****' AS first_name,
    left(last_name, 1) || '****' AS last_name, left(email, 1) || '****' AS email,
    left(current_manager_name, 1) || '****' AS current_manager_name,
    NULL::VARCHAR AS gender, NULL::VARCHAR AS ethnicity, NULL::DATE AS date_of_birth,
    NULL::DECIMAL(12, 2) AS current_salary_amount, NULL::DECIMAL(5, 2) AS current_bonus_target_pct)
FROM ${d_employee_current}
