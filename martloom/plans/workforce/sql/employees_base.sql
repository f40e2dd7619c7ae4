SELECT * EXCLUDE (raw_sk) FROM ${employee_records}
