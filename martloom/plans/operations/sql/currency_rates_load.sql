WITH accepted AS MATERIALIZED (FROM ${checked_lines} WHERE target_table = 'currency_rates_raw' AND reason IS NULL)
SELECT line_id, place + (SELECT greatest(max(raw_sk), 0) FROM currency_rates_raw) AS raw_sk,
       fields[1] AS raw_row_id, fields[2]::DATE AS rate_date, fields[3] AS base_currency,
       fields[4] AS target_currency,
       fields[5]::DECIMAL(18, 8) AS exchange_rate, fields[6] AS source_system,
       fields[7][:26]::TIMESTAMP AS src_updated_at, received_at AS load_ts
FROM accepted
