WITH totals AS (
    SELECT division, fiscal_year, fiscal_quarter, sum(COLUMNS('(.*)_amount')) AS "total_\1"
    FROM ${budget_with_variance} GROUP BY ALL
)
SELECT * EXCLUDE (n, d), (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))))::DECIMAL(36, 0) * 0.01
       AS variance_pct
FROM (SELECT *, (total_variance * 1000000)::HUGEINT AS n, (nullif(total_budget, 0) * 100)::HUGEINT AS d FROM totals)
