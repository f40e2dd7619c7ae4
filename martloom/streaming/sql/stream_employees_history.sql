FROM ${employees_history}
