WITH records (table_name, source_sk, business_id, record_name, active_flag, load_ts, is_too_long, competes) AS (
    SELECT 'cost_centers_raw', raw_sk, cost_center_id, cost_center_name, active_flag, load_ts, false, true
    FROM cost_centers_raw
    UNION ALL
    SELECT 'gl_accounts_raw', raw_sk, account_id, account_name, active_flag, load_ts, false, true FROM gl_accounts_raw
    UNION ALL
    SELECT 'country_codes_raw', raw_sk, country_code_iso2, country_name, active_flag, load_ts,
           (len(country_code_iso2) > 2 OR len(country_code_iso3) > 3 OR len(currency_code) > 3) IS TRUE,
           active_flag IS TRUE
    FROM country_codes_raw
), fates AS (
    SELECT *, CASE WHEN (load_ts >= '2023-01-01') IS NOT TRUE THEN 'stored'
                   WHEN is_too_long THEN 'rejected' ELSE 'appended' END AS fate
    FROM records
), identified AS (
    SELECT *, CASE fate WHEN 'stored' THEN source_sk WHEN 'appended' THEN
                  greatest(max(source_sk) FILTER (fate = 'stored') OVER (PARTITION BY table_name), 0)
                  + row_number() OVER (PARTITION BY table_name, fate ORDER BY source_sk) END AS raw_sk
    FROM fates
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, business_id, competes, fate = 'rejected'
                                 ORDER BY load_ts DESC NULLS FIRST, raw_sk DESC) AS place
    FROM identified
)
SELECT table_name, source_sk, raw_sk, business_id, record_name, active_flag, load_ts,
       CASE WHEN fate = 'rejected' THEN fate WHEN competes AND place = 1 THEN 'current' ELSE 'unused' END AS outcome
FROM ranked WHERE fate <> 'stored'
