SELECT DISTINCT cost_center_id, currency_code, fiscal_year, fiscal_quarter,
       sum(budget_amount) OVER this_quarter AS quarter_budget, sum(actual_amount) OVER this_quarter AS quarter_actual,
       sum(budget_amount) OVER so_far AS ytd_budget, sum(actual_amount) OVER so_far AS ytd_actual,
       sum(actual_amount::DECIMAL(20, 2) - budget_amount) OVER so_far AS ytd_variance
FROM ${budget_items} WHERE fiscal_year IS NOT NULL AND fiscal_quarter IN (1, 2, 3, 4)
WINDOW this_quarter AS (PARTITION BY cost_center_id, currency_code, fiscal_year, fiscal_quarter),
       so_far AS (PARTITION BY cost_center_id, currency_code, fiscal_year ORDER BY fiscal_quarter)
