FROM (
    SELECT 'general', 'd_date', count(), 1::BIGINT FROM ${d_date}
    UNION ALL SELECT 'general', 'd_country', count(), 1 FROM ${d_country}
    UNION ALL SELECT 'hr', model, row_count, 2 FROM ${hr_domain_refresh} WHERE layer = 'dm'
    UNION ALL SELECT 'finance', model, row_count, 2 FROM ${finance_domain_refresh} WHERE layer = 'dm'
) marts (domain, model, row_count, published_in_run)
