WITH job AS (
    SELECT DISTINCT ON (employee_id) * FROM ${employee_job_events} WHERE effective_date <= '2021-06-30'
    ORDER BY effective_date DESC
), pay AS (
    SELECT DISTINCT ON (employee_id) * FROM ${compensation_events} WHERE effective_date <= '2021-06-30'
    ORDER BY effective_date DESC
)
SELECT p.employee_id, first_name, last_name, employment_type, job.department_id, department_name, job_id,
       job.manager_employee_id, salary_amount, currency_code
FROM ${gapless_employee_versions} p
LEFT JOIN job ON job.employee_id = p.employee_id
LEFT JOIN pay ON pay.employee_id = p.employee_id
LEFT JOIN ${department_versions} d
    ON d.department_id = job.department_id AND TIMESTAMP '2021-06-30' BETWEEN d.valid_from AND d.valid_to
WHERE p.employee_id IS NOT NULL AND is_active AND TIMESTAMP '2021-06-30' BETWEEN p.valid_from AND p.valid_to
