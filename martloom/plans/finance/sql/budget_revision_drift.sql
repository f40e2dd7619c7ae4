WITH loads AS (
    SELECT budget_id, list(r ORDER BY load_ts NULLS LAST, raw_sk) AS versions
    FROM budget_items_raw r WHERE budget_id IS NOT NULL GROUP BY ALL
)
SELECT budget_id, versions[-1].cost_center_id AS cost_center_id, versions[-1].currency_code AS currency_code,
       len(versions) AS version_count,
       len([i FOR i IN range(1, len(versions))
            IF versions[i].budget_amount IS DISTINCT FROM versions[i + 1].budget_amount])
           AS revision_count,
       versions[1].budget_amount AS first_budget, versions[-1].budget_amount AS latest_budget,
       (latest_budget::DECIMAL(20, 2) - first_budget)::DECIMAL(19, 2) AS budget_change
FROM loads WHERE revision_count > 0
