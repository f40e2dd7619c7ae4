WITH wanted AS (
    SELECT currency_code, full_date
    FROM (SELECT currency_code, min(rate_date) AS first_quoted FROM ${usable_quotes} GROUP BY ALL)
    JOIN (SELECT DISTINCT full_date FROM ${date_dimension}) ON full_date >= first_quoted
)
SELECT wanted.*, rate_date, rate, full_date - rate_date AS age_days
FROM wanted ASOF JOIN ${usable_quotes} q ON q.currency_code = wanted.currency_code AND full_date >= rate_date
