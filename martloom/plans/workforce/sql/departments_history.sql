SELECT * EXCLUDE (place) REPLACE (strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
                                  strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to)
FROM ${department_versions}
