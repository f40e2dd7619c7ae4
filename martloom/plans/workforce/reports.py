"""The five standard workforce reports.

Each report takes a function that selects the requested columns for active employees, so unused
columns are never computed. Reports group by name rather than id, and salaries are used without
currency conversion.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, count, datediff, lit, try_divide

ActiveEmployeeSelector = Callable[..., DataFrame]


def build_roster_report(select_active_employees: ActiveEmployeeSelector) -> DataFrame:
    roster_df = select_active_employees(
        "employee_id",
        "employee_name",
        "current_department_name",
        "current_job_title",
        "current_manager_name",
        "current_location_code",
        "employment_type",
        "current_salary_amount",
        "current_bonus_target_pct",
        "current_currency_code",
        "current_job_start_date",
        "current_salary_effective_date",
    )
    return roster_df.withColumnsRenamed(
        {
            name: f"current_{name}"
            for name in ("job_start_date", "salary_effective_date")
        }
    )


def build_headcount_report(
    select_active_employees: ActiveEmployeeSelector,
) -> DataFrame:
    return (
        select_active_employees("current_department_name")
        .groupBy("department_name")
        .agg(count("*").alias("active_headcount"))
        .orderBy(asc_nulls_last("department_name"))
    )


def build_span_of_control_report(
    select_active_employees: ActiveEmployeeSelector,
) -> DataFrame:
    return (
        select_active_employees("current_manager_name")
        .fillna("UNASSIGNED")
        .groupBy("manager_name")
        .agg(count("*").alias("direct_report_count"))
        .orderBy("manager_name")
    )


def build_salary_report(select_active_employees: ActiveEmployeeSelector) -> DataFrame:
    # avg() on a decimal is limited to six decimal places, and averaging doubles depends on row order.
    # A sum in hundredths is exactly representable as a double, so this mean is rounded only once.
    mean_salary = try_divide(
        (F.sum("salary_amount") * 100).cast("double"), count("salary_amount") * 100
    )
    return (
        select_active_employees(
            "current_department_name", "current_job_family", "current_salary_amount"
        )
        .groupBy("department_name", "job_family")
        .agg(
            count("*").alias("employee_count"),
            mean_salary.alias("avg_salary"),
            F.min("salary_amount").alias("min_salary"),
            F.max("salary_amount").alias("max_salary"),
        )
        .orderBy(asc_nulls_last("department_name"), asc_nulls_last("job_family"))
    )


def build_tenure_report(
    select_active_employees: ActiveEmployeeSelector, as_of: date
) -> DataFrame:
    days_since_hire = datediff(lit(as_of), "hire_date")
    return (
        select_active_employees("current_department_name", "hire_date")
        .groupBy("department_name")
        .agg(
            avg(days_since_hire).alias("avg_tenure_days"),
            count("*").alias("employee_count"),
        )
        .orderBy(asc_nulls_last("department_name"))
    )
