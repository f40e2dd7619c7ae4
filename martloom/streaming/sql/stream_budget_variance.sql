FROM ${budget_variance_by_division}
