WITH versions AS (
    SELECT *, NOT is_current AND valid_to IS NOT NULL AND NOT EXISTS (
        FROM ${version_bounds} next
        WHERE next.entity = v.entity AND next.id = v.id AND next.valid_from = v.valid_to + INTERVAL 1 SECOND
    ) AS is_before_gap
    FROM ${version_bounds} v WHERE id IS NOT NULL
)
SELECT entity, id AS entity_id, count() AS version_count, count() FILTER (is_before_gap) AS gap_count,
       count() FILTER (valid_to < valid_from) AS inverted_count, bool_or(is_current) AS has_current
FROM versions GROUP BY ALL HAVING gap_count + inverted_count > 0 OR NOT has_current
