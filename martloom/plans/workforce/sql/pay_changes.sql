-- Percentages are rounded in whole hundredths, since dividing decimals would give a double.
WITH dated AS (FROM ${compensation_events} WHERE effective_date IS NOT NULL), steps AS (
    SELECT new.employee_id, new.effective_date, new.change_reason, new.currency_code, new.salary_amount,
           old.salary_amount AS previous_salary, new.effective_date - old.effective_date AS days_since_previous,
           if(new.currency_code = old.currency_code, new.salary_amount - old.salary_amount, NULL)::DECIMAL(19, 2)
               AS change_amount,
           (change_amount * 1000000)::HUGEINT AS n, nullif(old.salary_amount * 100, 0)::HUGEINT AS d
    FROM dated new ASOF JOIN dated old
        ON new.employee_id = old.employee_id AND new.effective_date > old.effective_date
)
SELECT * EXCLUDE (n, d), (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))))::DECIMAL(36, 0) * 0.01
       AS change_pct
FROM steps
