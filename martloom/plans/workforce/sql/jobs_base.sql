SELECT * EXCLUDE (raw_sk) FROM ${job_records}
