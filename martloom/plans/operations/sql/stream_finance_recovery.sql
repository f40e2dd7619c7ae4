WITH latest AS (
    SELECT DISTINCT ON (budget_id) * FROM (FROM budget_items_raw UNION ALL BY NAME FROM ${budget_items_load})
    ORDER BY load_ts DESC NULLS FIRST, line_id DESC NULLS LAST, raw_sk DESC
), lines AS (
    SELECT *, (actual_amount::DECIMAL(20, 2) - budget_amount)::DECIMAL(19, 2) AS variance_amount,
           (variance_amount * 1000000)::HUGEINT AS n, (nullif(budget_amount, 0)::DECIMAL(20, 2) * 100)::HUGEINT AS d
    FROM latest
)
SELECT budget_id, fiscal_year, fiscal_quarter, cost_center_key, cost_center_name, division,
       account_id, account_name, account_type, budget_amount, actual_amount, variance_amount,
       (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))))::DECIMAL(36, 0) * 0.01 AS variance_pct,
       currency_code, budget_version
FROM lines LEFT JOIN ${d_cost_center} USING (cost_center_id) LEFT JOIN ${gl_accounts} USING (account_id)
