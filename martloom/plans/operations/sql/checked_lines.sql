-- Every distinct delivered line with its fields and, if it cannot be loaded, the reason.
WITH widths (target_table, width) AS (
    VALUES ('employees_raw', 14), ('budget_items_raw', 13), ('currency_rates_raw', 7)
), rules (target_table, place, name, kind) AS (
    VALUES ('employees_raw', 1, 'raw_sk', 'integer'),
           ('employees_raw', 8, 'date_of_birth', 'date'),
           ('employees_raw', 9, 'hire_date', 'date'),
           ('employees_raw', 10, 'termination_date', 'date'),
           ('employees_raw', 14, 'src_updated_at', 'time'),
           ('budget_items_raw', 3, 'fiscal_year', 'integer'),
           ('budget_items_raw', 4, 'fiscal_quarter', 'integer'),
           ('budget_items_raw', 7, 'budget_amount', 'amount'),
           ('budget_items_raw', 8, 'actual_amount', 'amount'),
           ('budget_items_raw', 9, 'currency_code', 'code'),
           ('budget_items_raw', 12, 'approved_date', 'date'),
           ('budget_items_raw', 13, 'src_updated_at', 'time'),
           ('currency_rates_raw', 2, 'rate_date', 'date'),
           ('currency_rates_raw', 3, 'base_currency', 'code'),
           ('currency_rates_raw', 4, 'target_currency', 'code'),
           ('currency_rates_raw', 5, 'exchange_rate', 'rate'),
           ('currency_rates_raw', 7, 'src_updated_at', 'time')
), lines AS (
    SELECT *, array_to_string(pieces, '') = line_text || ',' AND len(pieces) = width AS is_record,
           [nullif(if(p[1] = '"', replace(p[2:-3], '""', '"'), p[:-2]), '') FOR p IN pieces] AS fields
    FROM (SELECT DISTINCT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",\r\n]*),') AS pieces
        FROM landing_lines)
    LEFT JOIN widths USING (target_table)
), faults AS (
    SELECT line_id, arg_min(name, place) AS bad_column
    FROM (SELECT *, fields[place] AS v FROM lines JOIN rules USING (target_table) WHERE is_record)
    WHERE v IS NOT NULL AND NOT CASE kind
        WHEN 'code' THEN length(v) <= 3
        WHEN 'integer' THEN v SIMILAR TO '-?[0-9]+' AND try_cast(v AS BIGINT) IS NOT NULL
        WHEN 'amount' THEN v SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND try_cast(v AS DECIMAL(18, 2)) IS NOT NULL
        WHEN 'rate' THEN v SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND try_cast(v AS DECIMAL(18, 8)) IS NOT NULL
        ELSE v[:10] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND v >= '0001' AND try_cast(v[:10] AS DATE) IS NOT NULL
             AND (length(v) = 10 OR kind = 'time' AND v[11:] SIMILAR TO ' [0-9]{2}(:[0-5][0-9]){2}(\.[0-9]{1,9})?'
                 AND v[12:13] < '24')
        END
    GROUP BY ALL
)
SELECT line_id, target_table, file_name, received_at, fields, bad_column,
       CASE WHEN width IS NULL THEN 'UNKNOWN_TARGET' WHEN is_record IS NOT TRUE THEN 'MALFORMED'
            WHEN bad_column IS NOT NULL THEN 'BAD_VALUE' END AS reason,
       rank() OVER (PARTITION BY target_table ORDER BY line_id) AS place
FROM lines LEFT JOIN faults USING (line_id)
