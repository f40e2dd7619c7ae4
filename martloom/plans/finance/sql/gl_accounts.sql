SELECT DISTINCT ON (account_id)
       * EXCLUDE (raw_sk, raw_row_id, src_updated_at, load_ts) RENAME (active_flag AS is_active)
FROM gl_accounts_raw ORDER BY load_ts DESC NULLS FIRST, raw_sk DESC
