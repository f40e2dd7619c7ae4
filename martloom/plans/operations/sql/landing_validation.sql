SELECT line_id, target_table, file_name, reason, bad_column FROM ${checked_lines} WHERE reason IS NOT NULL
