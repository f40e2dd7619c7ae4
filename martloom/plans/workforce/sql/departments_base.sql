SELECT * EXCLUDE (raw_sk) FROM ${department_records}
