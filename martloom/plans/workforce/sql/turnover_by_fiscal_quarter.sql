WITH moves AS (
    SELECT employment_type, unnest([hire_date, termination_date]) + INTERVAL 9 MONTH AS shifted,
           unnest([true, false]) AS joins
    FROM ${gapless_employee_versions} WHERE is_current AND employee_id IS NOT NULL
), quarters AS (
    SELECT employment_type, year(shifted) AS fiscal_year, quarter(shifted) AS fiscal_quarter,
           count() FILTER (joins) AS joiners, count() FILTER (NOT joins) AS leavers
    FROM moves WHERE shifted IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(joiners - leavers) OVER (PARTITION BY employment_type ORDER BY fiscal_year, fiscal_quarter))::BIGINT
       AS running_net
FROM quarters
