-- The employee records loaded before 2023, without re-deliveries, and which of them change anything.
WITH delivered AS (
    SELECT DISTINCT ON (employee_id, change_ts, attr_hash) * FROM ${employee_records}
    WHERE (load_ts >= '2023-01-01') IS NOT TRUE
    ORDER BY load_ts DESC NULLS FIRST, raw_row_id DESC NULLS FIRST, raw_sk DESC
)
SELECT *, row_number() OVER person AS place, lag(attr_hash) OVER person IS DISTINCT FROM attr_hash AS is_change,
       lead(raw_sk) OVER person IS NULL AS is_last
FROM delivered
WINDOW person AS (PARTITION BY employee_id
    ORDER BY change_ts NULLS FIRST, load_ts NULLS LAST, raw_row_id NULLS LAST, raw_sk)
