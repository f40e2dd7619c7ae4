SELECT id, day, first_name, last_name, first_name || ' ' || last_name AS employee_name
FROM ${version_on_event_day} f JOIN ${employee_versions} v
    ON f.entity = 'employee' AND (f.id, f.place) = (v.employee_id, v.place)
