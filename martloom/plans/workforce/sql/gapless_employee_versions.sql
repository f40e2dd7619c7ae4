SELECT * REPLACE (
    if(lead(place) OVER person IS NULL, TIMESTAMP '9999-12-31 23:59:59',
       lead(valid_from) OVER person - INTERVAL 1 SECOND) AS valid_to,
    lead(place) OVER person IS NULL AS is_current)
FROM ${employee_versions}
WINDOW person AS (PARTITION BY employee_id ORDER BY place)
