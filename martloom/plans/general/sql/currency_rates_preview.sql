FROM ${currency_rates_summary}
ORDER BY rate_date DESC NULLS FIRST, currency_pair NULLS LAST, rate NULLS LAST, source_system NULLS LAST
LIMIT 10
