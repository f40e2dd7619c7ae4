-- Cleaned job-role records with their identity, change time and hash.
SELECT *, ifnull(src_updated_at, load_ts) AS change_ts,
       md5(concat(job_title, '|', job_family, '|', job_level, '|', if(exempt_flag, 'Y', 'N'), '|', grade_band, '|',
                  fte_standard_hours)) AS attr_hash
FROM (SELECT * REPLACE (trim(job_title, ' ') AS job_title, trim(job_family, ' ') AS job_family,
                        upper(job_level) AS job_level, upper(grade_band) AS grade_band)
      FROM jobs_raw)
