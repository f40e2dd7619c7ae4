FROM (
    SELECT 'd_date', 'dm', count(), min(full_date), max(full_date) FROM ${d_date}
    UNION ALL SELECT 'd_country', 'dm', count(), NULL, NULL FROM ${d_country}
    UNION ALL SELECT 'country_directory', 'rpt', count(), NULL, NULL FROM ${country_directory}
    UNION ALL SELECT 'currency_rates_summary', 'rpt', count(), min(rate_date), max(rate_date)
        FROM ${currency_rates_summary}
) models (model, layer, row_count, first_date, last_date)
