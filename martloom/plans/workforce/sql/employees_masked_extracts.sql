SELECT 'full' AS access_level, * FROM employees_raw
UNION ALL
SELECT level, * EXCLUDE (level, shown) REPLACE (
    left(first_name, shown) || '****' AS first_name, left(last_name, shown) || '****' AS last_name,
    left(email, shown) || '****' AS email, NULL AS gender, NULL AS ethnicity, NULL AS date_of_birth)
FROM (SELECT *, unnest(['partial', 'none']) AS level, unnest([1, 0]) AS shown FROM employees_raw)
