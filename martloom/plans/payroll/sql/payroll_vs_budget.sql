WITH payroll AS (
    SELECT current_cost_center AS cost_center_id, current_currency_code AS currency_code,
           count() AS people, sum(current_salary_amount) AS paid
    FROM ${active_employees} GROUP BY ALL
), budgets AS (
    SELECT upper(cost_center_id) AS cost_center_id, upper(currency_code) AS currency_code,
           count() AS lines, sum(budget_amount) AS planned
    FROM ${budget_items} JOIN ${gl_accounts} USING (account_id)
    WHERE fiscal_year = 2024 AND account_category = 'Staff costs' GROUP BY ALL
)
SELECT cost_center_id, currency_code, ifnull(people, 0) AS employee_count, ifnull(lines, 0) AS budget_line_count,
       ifnull(paid, 0) AS payroll_amount, ifnull(planned, 0) AS staff_budget,
       staff_budget - payroll_amount AS headroom
FROM payroll FULL JOIN budgets USING (cost_center_id, currency_code)
WHERE cost_center_id IS NOT NULL AND currency_code IS NOT NULL
