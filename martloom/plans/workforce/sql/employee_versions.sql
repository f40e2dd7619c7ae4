SELECT DISTINCT r.* EXCLUDE (raw_sk, raw_row_id, src_updated_at, load_ts, change_ts, attr_hash),
       valid_from, valid_to, is_current, src_updated_at, load_ts, place
FROM ${employee_records} r JOIN ${version_bounds} v ON v.entity = 'employee' AND v.raw_sk = r.raw_sk
