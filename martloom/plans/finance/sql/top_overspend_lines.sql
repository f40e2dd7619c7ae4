SELECT division, fiscal_year, currency_code,
       rank() OVER (PARTITION BY division, fiscal_year, currency_code
                    ORDER BY variance_amount DESC, budget_id NULLS LAST) AS overspend_rank,
       budget_id, cost_center_name, account_name, budget_amount, actual_amount, variance_amount, variance_pct
FROM ${budget_with_variance} WHERE variance_amount > 0 QUALIFY overspend_rank <= 10
