FROM ${employee_current_snapshot} WHERE is_active
