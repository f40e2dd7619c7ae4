SELECT ifnull(current_manager_name, 'UNASSIGNED') AS manager_name, count() AS direct_report_count
FROM ${active_employees} GROUP BY ALL
