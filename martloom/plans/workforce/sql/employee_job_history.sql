WITH roles AS (
    FROM ${version_on_event_day} f JOIN ${job_versions} v
        ON f.entity = 'job' AND (f.id, f.place) = (v.job_id, v.place)
), units AS (
    FROM ${version_on_event_day} f
    JOIN ${department_versions} v ON f.entity = 'department' AND (f.id, f.place) = (v.department_id, v.place)
)
SELECT ev.employee_id, person.* EXCLUDE (id, day), effective_date AS valid_from,
       lead(effective_date - 1, 1, DATE '9999-12-31') OVER career AS valid_to,
       ev.job_id, job_title, job_family, job_level, grade_band,
       ev.department_id, department_name, business_unit, cost_center,
       ev.manager_employee_id, boss.employee_name AS manager_name, location_code, event_type,
       lead(false, 1, true) OVER career AS is_current_job
FROM ${employee_job_events} ev
LEFT JOIN ${name_on_event_day} person ON person.id = ev.employee_id AND person.day = effective_date
LEFT JOIN ${name_on_event_day} boss ON boss.id = ev.manager_employee_id AND boss.day = effective_date
LEFT JOIN roles ON roles.id = ev.job_id AND roles.day = effective_date
LEFT JOIN units ON units.id = ev.department_id AND units.day = effective_date
WINDOW career AS (PARTITION BY ev.employee_id ORDER BY effective_date NULLS FIRST)
