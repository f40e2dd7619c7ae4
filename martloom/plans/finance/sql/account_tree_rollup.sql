WITH RECURSIVE covers AS (
    SELECT account_id AS above, account_id AS below FROM ${gl_accounts} WHERE account_id IS NOT NULL
    UNION
    SELECT above, account_id FROM covers JOIN ${gl_accounts} ON parent_account_id = below
)
SELECT above AS account_id, fiscal_year, currency_code, count() AS line_count,
       count() FILTER (above = below) AS own_line_count,
       sum(budget_amount) AS total_budget, sum(actual_amount) AS total_actual
FROM covers JOIN ${budget_items} line ON line.account_id = below GROUP BY ALL
