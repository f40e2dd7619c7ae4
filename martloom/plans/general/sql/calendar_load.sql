SELECT (SELECT greatest(max(raw_sk), 0) FROM date_dimension_raw) + row_number() OVER (ORDER BY d) AS raw_sk,
       strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS full_date,
       strftime(d, '%w')::BIGINT AS day_of_week, strftime(d, '%a') AS day_name,
       strftime(d, '%d')::BIGINT AS day_of_month, strftime(d, '%j')::BIGINT AS day_of_year,
       strftime(d, '%V')::BIGINT AS week_of_year, strftime(d, '%m')::BIGINT AS month_number,
       strftime(d, '%b') AS month_name,
       (month_number + 2) // 3 AS quarter_number, format('Q{}', quarter_number) AS quarter_name,
       strftime(d, '%Y')::BIGINT AS year_number,
       year(d + INTERVAL 9 MONTH) AS fiscal_year, quarter(d + INTERVAL 9 MONTH) AS fiscal_quarter,
       isodow(d) > 5 AS is_weekend, false AS is_holiday, NULL::VARCHAR AS holiday_name,
       TIMESTAMP '2024-01-01' AS load_ts
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) days (d)
