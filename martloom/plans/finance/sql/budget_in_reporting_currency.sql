WITH lines AS (
    SELECT *, CASE WHEN fiscal_year BETWEEN 1900 AND 9999 AND fiscal_quarter BETWEEN 1 AND 4
                   THEN (make_date(fiscal_year - 1, 4, 1) + to_months(3 * fiscal_quarter::INT))::DATE - 1 END
                       AS period_end
    FROM ${budget_items}
), priced AS (
    SELECT budget_id, lines.currency_code, period_end, rate_date,
           if(lines.currency_code = 'ZEQ', 1, q.rate)::DECIMAL(18, 8) AS rate,
           (budget_amount::DECIMAL(20, 2) * 10000000000)::HUGEINT AS b,
           (actual_amount::DECIMAL(20, 2) * 10000000000)::HUGEINT AS a
    FROM lines ASOF LEFT JOIN ${usable_quotes} q ON q.currency_code = lines.currency_code AND period_end >= rate_date
)
SELECT * EXCLUDE (a, b, d), (sign(b) * ((2 * abs(b) + d) // (2 * d)))::DECIMAL(36, 0) * 0.01 AS budget_converted,
       (sign(a) * ((2 * abs(a) + d) // (2 * d)))::DECIMAL(36, 0) * 0.01 AS actual_converted
FROM (SELECT *, (rate::DECIMAL(20, 8) * 100000000)::HUGEINT AS d FROM priced)
