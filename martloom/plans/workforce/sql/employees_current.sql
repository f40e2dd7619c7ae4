FROM ${employees_history} WHERE is_current
