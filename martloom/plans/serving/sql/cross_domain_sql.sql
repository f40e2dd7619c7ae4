WITH facts AS (
    SELECT 'hr' AS domain, fiscal_year, fiscal_quarter, currency_code, salary_amount AS amount
    FROM ${f_employee_comp_history} LEFT JOIN ${d_date} ON date_key = strftime(valid_from, '%Y%m%d')::BIGINT
    UNION ALL SELECT 'finance', fiscal_year, fiscal_quarter, currency_code, budget_amount FROM ${f_budget_variance}
), totals AS (
    SELECT * EXCLUDE (amount), count(*) AS row_count, sum(amount) AS total_amount FROM facts GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM ${d_date} day
        WHERE day.fiscal_year = totals.fiscal_year AND day.fiscal_quarter = totals.fiscal_quarter
          AND NOT ifnull(is_weekend OR is_holiday, false)) AS working_days,
       (SELECT count(*) FROM ${d_country} country WHERE country.currency_code = totals.currency_code) AS country_count
FROM totals
