SELECT DISTINCT ON (cost_center_id)
       * EXCLUDE (raw_sk, raw_row_id, src_updated_at, load_ts) RENAME (active_flag AS is_active)
FROM cost_centers_raw ORDER BY load_ts DESC NULLS FIRST, raw_sk DESC
