WITH roles (role, access_level) AS (
    VALUES ('DEVELOPER', 'full'), ('DATASTEWARD', 'full'), ('MANAGER', 'partial'), ('ANALYST', 'none')
), pay AS (
    SELECT 'full' AS access_level, * FROM compensation_events_raw
    UNION ALL SELECT unnest(['partial', 'none']), * FROM ${compensation_masked_extract}
), seen AS (
    SELECT role, 'employees_raw' AS table_name, employee_id, first_name, last_name, email, date_of_birth, gender
    FROM ${employees_masked_extracts} JOIN roles USING (access_level)
    UNION ALL BY NAME
    SELECT role, 'compensation_events_raw' AS table_name, employee_id, salary_amount, bonus_target_pct, currency_code
    FROM pay JOIN roles USING (access_level)
)
SELECT *, count(*) AS row_count FROM seen GROUP BY ALL
