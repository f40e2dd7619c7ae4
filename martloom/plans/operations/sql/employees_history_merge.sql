SELECT *, EXISTS (FROM employees_raw r
       WHERE r.employee_id IS NOT DISTINCT FROM h.employee_id AND r.load_ts >= '2023-01-01') AS is_touched
FROM ${employees_history} h
