WITH accepted AS MATERIALIZED (FROM ${checked_lines} WHERE target_table = 'budget_items_raw' AND reason IS NULL)
SELECT line_id, place + (SELECT greatest(max(raw_sk), 0) FROM budget_items_raw) AS raw_sk,
       fields[1] AS raw_row_id, fields[2] AS budget_id, fields[3]::BIGINT AS fiscal_year,
       fields[4]::BIGINT AS fiscal_quarter,
       fields[5] AS cost_center_id, fields[6] AS account_id,
       fields[7]::DECIMAL(18, 2) AS budget_amount, fields[8]::DECIMAL(18, 2) AS actual_amount,
       fields[9] AS currency_code, fields[10] AS budget_version, fields[11] AS approved_by,
       fields[12]::DATE AS approved_date,
       fields[13][:26]::TIMESTAMP AS src_updated_at, received_at AS load_ts
FROM accepted
