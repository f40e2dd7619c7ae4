WITH populated AS (
    SELECT 'employees_raw' AS object_name, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM employees_raw) ON COLUMNS(*))
    UNION ALL
    SELECT 'compensation_events_raw', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM compensation_events_raw) ON COLUMNS(*))
), tags (names, category, classification) AS (
    VALUES (['first_name', 'last_name'], 'NAME', 'CONFIDENTIAL'),
           (['email'], 'EMAIL', 'CONFIDENTIAL'),
           (['date_of_birth'], 'SENSITIVE_DATE', 'SENSITIVE'),
           (['gender', 'ethnicity'], 'NAME', 'SENSITIVE'),
           (['salary_amount', 'bonus_target_pct'], 'FINANCIAL_PROFILE', 'SENSITIVE')
)
SELECT unnest(['PII_CATEGORY', 'PII_CLASSIFICATION']) AS tag_name, unnest([category, classification]) AS tag_value,
       name AS column_name, object_name, value AS populated_count
FROM populated JOIN tags ON list_contains(names, name)
