WITH rates AS (
    SELECT currency_code, arg_max(rate, rate_date) AS rate FROM ${usable_quotes} WHERE rate_date <= '2024-01-01'
    GROUP BY ALL
    UNION ALL SELECT 'ZEQ', 1
), salaries AS (
    SELECT current_business_unit AS business_unit,
           (current_salary_amount::DECIMAL(20, 2) * 10000000000)::HUGEINT AS n,
           (rate::DECIMAL(20, 8) * 100000000)::HUGEINT AS d,
           (sign(n) * ((2 * abs(n) + d) // (2 * d)))::DECIMAL(36, 0) * 0.01 AS salary
    FROM ${active_employees} LEFT JOIN rates ON currency_code = current_currency_code
)
SELECT business_unit, count() AS employee_count, count() - count(salary) AS unconverted_count,
       sum(salary) AS total_salary
FROM salaries GROUP BY ALL
