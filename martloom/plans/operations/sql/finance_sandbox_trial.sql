WITH lines AS (
    SELECT DISTINCT ON (budget_id) * FROM (FROM budget_items_raw UNION ALL BY NAME FROM ${budget_items_load})
    ORDER BY load_ts DESC NULLS FIRST, line_id DESC NULLS LAST, raw_sk DESC
), totals AS (
    SELECT division, fiscal_year, fiscal_quarter, sum(budget_amount) AS budget, sum(actual_amount) AS actual,
           sum(actual_amount::DECIMAL(20, 2) - budget_amount) AS variance
    FROM lines LEFT JOIN ${cost_centers} USING (cost_center_id) GROUP BY ALL
)
SELECT 'base' AS environment, * FROM ${budget_variance_by_division}
UNION ALL
SELECT 'sandbox', * EXCLUDE (n, d),
       (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))))::DECIMAL(36, 0) * 0.01
FROM (SELECT *, (variance * 1000000)::HUGEINT AS n, (nullif(budget, 0) * 100)::HUGEINT AS d FROM totals)
