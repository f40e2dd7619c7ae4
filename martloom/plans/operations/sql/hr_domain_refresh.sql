FROM (
    SELECT 'd_department_current', 'dm', count(), 0::BIGINT FROM ${d_department_current}
    UNION ALL SELECT 'd_job_current', 'dm', count(), 0 FROM ${d_job_current}
    UNION ALL SELECT 'd_employee_current', 'dm', count(), count() - count(employee_key + department_key + job_key)
              FROM ${d_employee_current}
    UNION ALL SELECT 'f_employee_job_history', 'dm', count(), count() - count(employee_key + department_key + job_key)
              FROM ${f_employee_job_history}
    UNION ALL SELECT 'f_employee_comp_history', 'dm', count(), count() - count(employee_key + department_key + job_key)
              FROM ${f_employee_comp_history}
    UNION ALL SELECT 'employee_roster', 'rpt', count(), 0 FROM ${employee_roster}
    UNION ALL SELECT 'headcount_by_department', 'rpt', count(), 0 FROM ${headcount_by_department}
    UNION ALL SELECT 'manager_span_of_control', 'rpt', count(), 0 FROM ${manager_span_of_control}
    UNION ALL SELECT 'compensation_current', 'rpt', count(), 0 FROM ${compensation_current}
    UNION ALL SELECT 'tenure_by_department', 'rpt', count(), 0 FROM ${tenure_by_department}
) models (model, layer, row_count, unkeyed_rows)
