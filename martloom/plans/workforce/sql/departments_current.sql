FROM ${departments_history} WHERE is_current
