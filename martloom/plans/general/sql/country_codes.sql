SELECT DISTINCT ON (country_code_iso2) * EXCLUDE (raw_sk, src_updated_at, load_ts) RENAME (active_flag AS is_active)
FROM country_codes_raw WHERE active_flag ORDER BY load_ts DESC NULLS FIRST, raw_sk DESC
