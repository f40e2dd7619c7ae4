-- The records of all three histories without re-deliveries, numbered per id in order of change.
WITH records AS (
    SELECT 'employee' AS entity, employee_id AS id, change_ts, attr_hash, load_ts, raw_row_id, raw_sk
    FROM ${employee_records}
    UNION ALL
    SELECT 'department', department_id, change_ts, attr_hash, load_ts, raw_row_id, raw_sk FROM ${department_records}
    UNION ALL
    SELECT 'job', job_id, change_ts, attr_hash, load_ts, raw_row_id, raw_sk FROM ${job_records}
), delivered AS (
    SELECT DISTINCT ON (entity, id, change_ts, attr_hash) * FROM records
    ORDER BY load_ts DESC NULLS FIRST, raw_row_id DESC NULLS FIRST, raw_sk DESC
)
SELECT *, row_number() OVER (PARTITION BY entity, id
                             ORDER BY change_ts NULLS FIRST, load_ts NULLS LAST, raw_row_id NULLS LAST, raw_sk)
                                 AS place
FROM delivered
