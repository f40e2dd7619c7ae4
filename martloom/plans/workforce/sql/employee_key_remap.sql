WITH keys AS (
    SELECT employee_id, rank() OVER (ORDER BY employee_id NULLS LAST) AS old, NULL AS new
    FROM ${employees_known_at_close} WHERE is_change AND is_last
    UNION ALL
    SELECT employee_id, NULL, rank() OVER (ORDER BY employee_id NULLS LAST) FROM ${employees_current}
)
SELECT employee_id, max(old) AS old_key, max(new) AS new_key,
       CASE WHEN old_key = new_key THEN 'same' WHEN old_key <> new_key THEN 'renumbered'
            WHEN old_key IS NULL THEN 'added' ELSE 'dropped' END AS key_status
FROM keys GROUP BY employee_id
