SELECT rate_date, format('{}/{}', from_currency, to_currency) AS currency_pair, rate, source_system
FROM ${directed_quotes}
