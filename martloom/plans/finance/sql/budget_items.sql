SELECT DISTINCT ON (budget_id) * EXCLUDE (raw_sk, raw_row_id, src_updated_at, load_ts)
FROM budget_items_raw ORDER BY load_ts DESC NULLS FIRST, raw_sk DESC
