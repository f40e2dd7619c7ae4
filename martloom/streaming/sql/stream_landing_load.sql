SELECT target_table, file_name, count() FILTER (reason IS NULL) AS loaded_lines, count(reason) AS rejected_lines
FROM ${checked_lines} GROUP BY ALL
