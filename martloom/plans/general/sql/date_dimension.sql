SELECT DISTINCT ON (date_key) * EXCLUDE (raw_sk, load_ts) FROM date_dimension_raw
ORDER BY load_ts DESC NULLS FIRST, raw_sk DESC
