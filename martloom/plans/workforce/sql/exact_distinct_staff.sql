-- The true counts that distinct_staff_approx estimates.
SELECT ['location_year', 'location', 'year', 'all'][1 + grouping(location_code, event_year)] AS grain,
       location_code, event_year, count() AS row_count, count(DISTINCT employee_id) AS distinct_employees
FROM (SELECT employee_id, upper(location_code) AS location_code, year(effective_date) AS event_year
      FROM employee_job_events_raw)
WHERE employee_id IS NOT NULL AND event_year IS NOT NULL
GROUP BY CUBE (location_code, event_year)
