-- Cleaned employee records with their identity, change time and hash.
WITH cleaned AS (
    SELECT * REPLACE (
        array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(first_name, '[^ .-]+|[ .-]')], '')
            AS first_name,
        array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(last_name, '[^ .-]+|[ .-]')], '')
            AS last_name,
        upper(gender) AS gender,
        upper(employment_status) AS employment_status,
        upper(employment_type) AS employment_type,
        lower(email) AS email)
    FROM employees_raw
)
SELECT * EXCLUDE (src_updated_at, load_ts),
       (employment_status = 'ACTIVE' AND termination_date IS NULL) IS TRUE AS is_active,
       src_updated_at, load_ts, ifnull(src_updated_at, load_ts) AS change_ts,
       md5(concat(first_name, '|', last_name, '|', gender, '|', ethnicity, '|', date_of_birth, '|', hire_date, '|',
                  termination_date, '|', employment_status, '|', employment_type, '|', email)) AS attr_hash
FROM cleaned
