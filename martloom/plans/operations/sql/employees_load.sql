WITH accepted AS MATERIALIZED (
    FROM ${checked_lines} WHERE target_table = 'employees_raw' AND reason IS NULL
), taken AS (
    SELECT raw_sk FROM employees_raw UNION SELECT fields[1]::BIGINT FROM accepted UNION SELECT 1::BIGINT << 48
)
SELECT line_id, ifnull(fields[1]::BIGINT, (SELECT max(raw_sk) FROM taken)
           + count(*) FILTER (fields[1] IS NULL) OVER (ORDER BY line_id)) AS raw_sk,
       fields[2] AS raw_row_id, fields[3] AS employee_id, fields[4] AS first_name, fields[5] AS last_name,
       fields[6] AS gender, fields[7] AS ethnicity, fields[8]::DATE AS date_of_birth, fields[9]::DATE AS hire_date,
       fields[10]::DATE AS termination_date, fields[11] AS employment_status, fields[12] AS employment_type,
       fields[13] AS email, fields[14][:26]::TIMESTAMP AS src_updated_at, received_at AS load_ts
FROM accepted
