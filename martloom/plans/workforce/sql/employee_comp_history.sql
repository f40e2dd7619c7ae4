SELECT employee_id, person.* EXCLUDE (id, day), effective_date AS valid_from,
       lead(effective_date - 1, 1, DATE '9999-12-31') OVER career AS valid_to,
       salary_amount, bonus_target_pct, currency_code, change_reason,
       lead(false, 1, true) OVER career AS is_current_comp
FROM ${compensation_events}
LEFT JOIN ${name_on_event_day} person ON person.id = employee_id AND person.day = effective_date
WINDOW career AS (PARTITION BY employee_id ORDER BY effective_date NULLS FIRST)
