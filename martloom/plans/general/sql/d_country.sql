SELECT rank() OVER (ORDER BY country_code_iso2 NULLS LAST) AS country_key, * EXCLUDE (is_active) FROM ${country_codes}
