-- Cleaned department records with their identity, change time and hash.
SELECT *, ifnull(src_updated_at, load_ts) AS change_ts,
       md5(concat(department_name, '|', cost_center, '|', business_unit, '|', manager_employee_id, '|',
                  if(active_flag, 'Y', 'N'))) AS attr_hash
FROM (SELECT * REPLACE (trim(department_name, ' ') AS department_name, upper(cost_center) AS cost_center,
                        trim(business_unit, ' ') AS business_unit)
      FROM departments_raw)
