-- Who attrition_risk_model scores, whether they then left, and a plain score to beat:
-- the share of known people of the same employment type who had left.
WITH known AS (
    SELECT DISTINCT ON (employee_id) * FROM ${employee_records}
    WHERE load_ts < '2023-01-01' AND employee_id IS NOT NULL
    ORDER BY change_ts DESC, load_ts DESC, raw_row_id DESC NULLS FIRST, raw_sk DESC
)
SELECT employee_id, (year(today.termination_date) = 2023) IS TRUE AS left_in_year,
       avg((known.termination_date IS NOT NULL)::INT) OVER (PARTITION BY known.employment_type) AS share_gone
FROM known JOIN (FROM ${gapless_employee_versions} WHERE is_current) today USING (employee_id)
QUALIFY known.is_active
