-- The inverse is rounded in whole units of the eighth place, since dividing decimals would give a double.
WITH quotes AS (
    SELECT *, (nullif(exchange_rate, 0)::DECIMAL(20, 8) * 100000000)::HUGEINT AS d,
           ((sign(d) * ((20000000000000000 + abs(d)) // (2 * abs(d))))::DECIMAL(20, 0) * 0.00000001)::DECIMAL(18, 8)
               AS inverse
    FROM ${currency_rates_latest}
)
FROM (SELECT rate_date, base_currency, target_currency, exchange_rate, inverse, source_system, false FROM quotes
      UNION ALL
      SELECT rate_date, target_currency, base_currency, inverse, exchange_rate, source_system, true FROM quotes
      WHERE base_currency != target_currency
) directed (rate_date, from_currency, to_currency, rate, inverse_rate, source_system, is_reversed)
