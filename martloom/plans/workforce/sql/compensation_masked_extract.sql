SELECT * REPLACE (NULL::DECIMAL(12, 2) AS salary_amount, NULL::DECIMAL(5, 2) AS bonus_target_pct)
FROM compensation_events_raw
