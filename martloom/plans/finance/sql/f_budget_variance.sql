SELECT budget_id, fiscal_year, fiscal_quarter, cost_center_key,
       line.* EXCLUDE (budget_id, fiscal_year, fiscal_quarter, cost_center_id)
FROM ${budget_with_variance} line LEFT JOIN ${d_cost_center} USING (cost_center_id)
