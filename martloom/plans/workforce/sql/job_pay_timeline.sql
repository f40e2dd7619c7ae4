SELECT employee_id, greatest(job.valid_from, pay.valid_from) AS valid_from,
       least(job.valid_to, pay.valid_to) AS valid_to,
       job_id, department_id, salary_amount, bonus_target_pct, currency_code
FROM ${employee_job_history} job JOIN ${employee_comp_history} pay USING (employee_id)
WHERE job.valid_from <= pay.valid_to AND pay.valid_from <= job.valid_to
