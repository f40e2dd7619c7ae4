SELECT cost_center_name, division, budget_owner, sum(COLUMNS('(.*)_amount')) AS "total_\1",
       ['UNDER', 'ON_BUDGET', 'OVER'][2 + ifnull(sign(sum(actual_amount::DECIMAL(20, 2) - budget_amount)), 0)::INT]
           AS over_under_budget
FROM ${budget_items} JOIN ${cost_centers} USING (cost_center_id)
GROUP BY cost_center_name, division, budget_owner
