SELECT DISTINCT ON (rate_date, base_currency, target_currency) * EXCLUDE (raw_sk, raw_row_id, src_updated_at, load_ts)
FROM currency_rates_raw ORDER BY load_ts DESC NULLS FIRST, raw_sk DESC
