SELECT DISTINCT ON (to_currency, rate_date) to_currency AS currency_code, rate_date, rate
FROM ${directed_quotes}
WHERE from_currency = 'ZEQ' AND to_currency <> 'ZEQ' AND rate > 0 AND rate_date IS NOT NULL
ORDER BY is_reversed
