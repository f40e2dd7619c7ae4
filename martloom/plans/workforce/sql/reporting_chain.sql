-- Walks down from every top. Whoever is never reached is in or below a ring.
WITH RECURSIVE reached AS (
    SELECT employee_id, if(manager_employee_id IS NULL, 'ROOTED', 'BROKEN') AS status, employee_id AS top,
           0::BIGINT AS depth
    FROM ${manager_links} l WHERE NOT EXISTS (FROM ${manager_links} m WHERE m.employee_id = l.manager_employee_id)
    UNION ALL
    SELECT l.employee_id, status, top, depth + 1 FROM reached JOIN ${manager_links} l
           ON l.manager_employee_id = reached.employee_id
)
SELECT employee_id, manager_employee_id, ifnull(status, 'CYCLE') AS chain_status, top AS top_employee_id, depth
FROM ${manager_links} LEFT JOIN reached USING (employee_id)
