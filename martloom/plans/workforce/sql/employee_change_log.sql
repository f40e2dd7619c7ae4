WITH cells AS (
    FROM (SELECT employee_id, place, valid_from,
                 nullif(COLUMNS('_name|gender|ethnicity|date_of|_date|employment_|email')::VARCHAR, '') AS "\0"
          FROM ${employee_versions})
    UNPIVOT INCLUDE NULLS (value FOR attribute_name IN (COLUMNS(* EXCLUDE (employee_id, place, valid_from))))
)
SELECT employee_id, valid_from AS changed_at, attribute_name, lag(value) OVER trail AS old_value, value AS new_value
FROM cells WHERE employee_id IS NOT NULL
WINDOW trail AS (PARTITION BY employee_id, attribute_name ORDER BY place)
QUALIFY row_number() OVER trail > 1 AND old_value IS DISTINCT FROM new_value
