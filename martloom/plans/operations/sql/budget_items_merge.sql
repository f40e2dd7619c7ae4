WITH winners AS (
    SELECT DISTINCT ON (budget_id) budget_id AS id, (load_ts >= '2023-01-01') IS TRUE AS is_new,
           bool_and((load_ts >= '2023-01-01') IS TRUE) OVER (PARTITION BY budget_id) AS has_only_new
    FROM budget_items_raw ORDER BY load_ts DESC NULLS FIRST, raw_sk DESC
)
SELECT line.*, CASE WHEN has_only_new THEN 'inserted' WHEN is_new THEN 'updated' ELSE 'kept' END AS merge_action
FROM ${budget_items} line JOIN winners ON id IS NOT DISTINCT FROM budget_id
