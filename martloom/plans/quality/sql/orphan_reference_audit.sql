WITH links (table_name, column_name, target) AS (
    VALUES ('employee_job_events_raw', 'employee_id', 'employee'),
           ('employee_job_events_raw', 'manager_employee_id', 'employee'),
           ('employee_job_events_raw', 'department_id', 'department'),
           ('employee_job_events_raw', 'job_id', 'job'),
           ('compensation_events_raw', 'employee_id', 'employee'),
           ('departments_raw', 'manager_employee_id', 'employee'),
           ('budget_items_raw', 'cost_center_id', 'center'),
           ('budget_items_raw', 'account_id', 'account'),
           ('gl_accounts_raw', 'parent_account_id', 'account')
), uses AS (
    SELECT 'employee_job_events_raw' AS table_name, column_name, value, raw_sk FROM employee_job_events_raw
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (employee_id, manager_employee_id, department_id, job_id))
    UNION ALL SELECT 'compensation_events_raw', 'employee_id', employee_id, raw_sk FROM compensation_events_raw
    UNION ALL SELECT 'departments_raw', 'manager_employee_id', manager_employee_id, raw_sk FROM departments_raw
    UNION ALL SELECT 'budget_items_raw', 'cost_center_id', cost_center_id, raw_sk FROM budget_items_raw
    UNION ALL SELECT 'budget_items_raw', 'account_id', account_id, raw_sk FROM budget_items_raw
    UNION ALL SELECT 'gl_accounts_raw', 'parent_account_id', parent_account_id, raw_sk FROM gl_accounts_raw
), known (kind, id) AS (
    SELECT 'employee', employee_id FROM employees_raw
    UNION SELECT 'department', department_id FROM departments_raw
    UNION SELECT 'job', job_id FROM jobs_raw
    UNION SELECT 'center', cost_center_id FROM cost_centers_raw
    UNION SELECT 'account', account_id FROM gl_accounts_raw
)
SELECT table_name, column_name, count(raw_sk) AS row_count, count(raw_sk) - count(value) AS null_rows,
       count(value) - count(id) AS orphan_rows, count(DISTINCT value) - count(DISTINCT id) AS orphan_values
FROM links LEFT JOIN uses USING (table_name, column_name) LEFT JOIN known ON kind = target AND id = value
GROUP BY ALL
