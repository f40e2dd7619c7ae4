SELECT country_name, country_code_iso2 AS iso2, continent, region,
       format('{} ({})', currency_code, currency_name) AS currency
FROM ${country_codes}
