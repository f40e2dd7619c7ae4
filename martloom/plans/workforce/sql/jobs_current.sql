FROM ${jobs_history} WHERE is_current
