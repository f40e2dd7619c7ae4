FROM (
    SELECT 'f_budget_variance', 'dm', count(), sum(budget_amount), sum(actual_amount) FROM ${f_budget_variance}
    UNION ALL SELECT 'd_cost_center', 'dm', count(), NULL, NULL FROM ${d_cost_center}
    UNION ALL SELECT 'budget_variance_by_division', 'rpt', count(), sum(total_budget), sum(total_actual)
              FROM ${budget_variance_by_division}
    UNION ALL SELECT 'cost_center_summary', 'rpt', count(), sum(total_budget), sum(total_actual)
        FROM ${cost_center_summary}
) models (model, layer, row_count, budget_total, actual_total)
