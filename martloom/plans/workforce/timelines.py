"""Historical workforce analysis: point-in-time snapshots, month-end headcount, transfers and changes.

Rows with a null employee id and events with a null effective date are excluded. Staging leaves at
most one event per employee and day, so window partition sizes are bounded by the number of days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    last,
    last_day,
    lead,
    lit,
    struct,
    when,
    year,
)

from martloom.functions.dates import fiscal_quarter, fiscal_year, month_index
from martloom.functions.money import percent
from martloom.operators.history import current_rows, rows_as_of, with_previous_version
from martloom.operators.intervals import to_day_spans, join_points_to_ranges
from martloom.operators.lookup import null_safe_join, lookup_dimension
from martloom.operators.numbering import with_surrogate_key
from martloom.operators.spells import overlay
from martloom.plans.workforce.columns import PAY
from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.staging import (
    EMPLOYEE_ATTRIBUTES,
    EMPLOYEES,
    JOB_EVENTS,
    PAY_EVENTS,
    clean_employees,
    get_latest_events,
)
from martloom.session import run_concurrently

_HAS_EMPLOYEE_ID = "employee_id is not null"


def _select_dated_events(events_df: DataFrame, *value_columns: str) -> DataFrame:
    dated_df = events_df.where(f"{_HAS_EMPLOYEE_ID} and effective_date is not null")
    return dated_df.select("employee_id", "effective_date", *value_columns)


def _get_latest_values_as_of(
    hr: Workforce, feed: str, as_of: date, *value_columns: str
) -> DataFrame:
    """Return ``value_columns`` from each employee's latest event on or before ``as_of``."""
    return get_latest_events(
        feed, hr.raw(feed).where(col("effective_date") <= as_of)
    ).select("employee_id", *value_columns)


def _get_active_employees_as_of(hr: Workforce, as_of: date) -> DataFrame:
    return rows_as_of(hr.employees_history_gapless, as_of).where(
        f"is_active and {_HAS_EMPLOYEE_ID}"
    )


def get_workforce_as_of(hr: Workforce, as_of: date) -> DataFrame:
    """Return employees active at the start of ``as_of``, with the assignment and pay in effect on that date.

    The department name uses a strict point-in-time lookup: it is null if the date falls in a gap
    in the department's history or before its first version.
    """
    hr.set_up("employees_history_gapless", "departments_history")
    assignments_df = _get_latest_values_as_of(
        hr, JOB_EVENTS, as_of, "department_id", "job_id", "manager_employee_id"
    )
    pay_df = _get_latest_values_as_of(
        hr, PAY_EVENTS, as_of, "salary_amount", "currency_code"
    )
    employees_df = (
        _get_active_employees_as_of(hr, as_of)
        .join(assignments_df, "employee_id", "left")
        .join(pay_df, "employee_id", "left")
    )
    departments_df = rows_as_of(hr.departments_history, as_of).select(
        "department_id", "department_name"
    )
    hot_keys = hr.hot(JOB_EVENTS, "department_id")
    return lookup_dimension(
        employees_df,
        departments_df,
        "department_id",
        hot=hot_keys,
        row_id=["employee_id"],
    ).select(
        "employee_id",
        "first_name",
        "last_name",
        "employment_type",
        "department_id",
        "department_name",
        "job_id",
        "manager_employee_id",
        "salary_amount",
        "currency_code",
    )


def compute_month_end_headcount(hr: Workforce, calendar_df: DataFrame) -> DataFrame:
    """Count active employees per department at the end of each month present in ``calendar_df``.

    To avoid exploding to one row per employee and month, each department assignment emits +1 in its
    first month and -1 after its last. A running sum per department then gives the headcount.
    """
    hr.set_up("employees_history_gapless", "employee_job_events")
    active_spans_df = to_day_spans(
        hr.employees_history_gapless.where(f"is_active and {_HAS_EMPLOYEE_ID}"),
        ["employee_id"],
    )
    job_events_df = _select_dated_events(hr.employee_job_events, "department_id")
    timeline_df = active_spans_df.selectExpr(
        "employee_id",
        "stack(2, first_day, 1, date_add(last_day, 1), -1) as (effective_date, step)",
    ).unionByName(
        job_events_df.selectExpr(
            "employee_id", "effective_date", "struct(department_id) as post"
        ),
        True,
    )

    employee_window = Window.partitionBy("employee_id").orderBy("effective_date")
    month = month_index(col("effective_date"))
    assignments_df = timeline_df.select(
        last("post", ignorenulls=True)
        .over(employee_window)["department_id"]
        .alias("department_id"),
        F.sum("step").over(employee_window).alias("present"),
        month.alias("from_month"),
        lead(month).over(employee_window).alias("until_month"),
    ).where("present > 0 and from_month < until_month")

    deltas_df = (
        assignments_df.selectExpr(
            "department_id",
            "stack(2, from_month, 1, until_month, -1) as (month, change)",
        )
        .groupBy("department_id", "month")
        .agg(F.sum("change").alias("change"))
    )
    department_window = Window.partitionBy("department_id").orderBy("month")
    headcount_ranges_df = deltas_df.withColumns(
        {
            "active_headcount": F.sum("change").over(department_window),
            "last_month": lead("month").over(department_window) - 1,
        }
    ).where("active_headcount > 0")
    month_ends_df = calendar_df.select(
        last_day("full_date").alias("month_end")
    ).distinct()
    monthly_df = join_points_to_ranges(
        headcount_ranges_df,
        col("month"),
        col("last_month"),
        month_ends_df,
        month_index(col("month_end")),
    )
    return monthly_df.select("month_end", "department_id", "active_headcount")


def compute_restated_headcount(hr: Workforce, cutoff: date) -> DataFrame:
    """Compare headcount for the day before ``cutoff`` as known at the time and as restated from current data."""
    as_of = cutoff - timedelta(days=1)

    def get_department_assignments(snapshot: Workforce) -> DataFrame:
        departments_df = _get_latest_values_as_of(
            snapshot, JOB_EVENTS, as_of, "department_id"
        )
        assignments_df = _get_active_employees_as_of(snapshot, as_of).join(
            departments_df, "employee_id", "left"
        )
        return assignments_df.select(
            "department_id", lit(snapshot is hr).alias("is_restated")
        )

    reported_df, restated_df = run_concurrently(
        hr.spark, get_department_assignments, [hr.known_before(cutoff), hr]
    )
    return (
        reported_df.union(restated_df)
        .groupBy("department_id")
        .agg(
            count_if(~col("is_restated")).alias("reported_headcount"),
            count_if("is_restated").alias("restated_headcount"),
        )
        .withColumn("headcount_change", expr("restated_headcount - reported_headcount"))
    )


def build_job_and_pay_intervals(hr: Workforce) -> DataFrame:
    """Return the date intervals during which both an employee's job and pay were unchanged."""
    job_events_df = _select_dated_events(
        hr.employee_job_events, "job_id", "department_id"
    )
    return overlay(
        "employee_id",
        "effective_date",
        job_events_df,
        _select_dated_events(hr.compensation_events, *PAY),
    )


def compute_turnover(hr: Workforce) -> DataFrame:
    """Count hires and terminations per employment type and fiscal quarter, with the cumulative net change."""
    employees_df = current_rows(hr.employees_history_gapless).where(_HAS_EMPLOYEE_ID)
    events_df = employees_df.selectExpr(
        "employment_type",
        "stack(2, hire_date, true, termination_date, false) as (day, joins)",
    )
    event_date = col("day")
    cumulative_window = Window.partitionBy("employment_type").orderBy(
        "fiscal_year", "fiscal_quarter"
    )
    return (
        events_df.where(event_date.isNotNull())
        .groupBy(
            "employment_type",
            fiscal_year(event_date).alias("fiscal_year"),
            fiscal_quarter(event_date).alias("fiscal_quarter"),
        )
        .agg(
            count_if("joins").alias("joiners"), count_if(~col("joins")).alias("leavers")
        )
        .withColumn(
            "running_net", F.sum(expr("joiners - leavers")).over(cumulative_window)
        )
    )


def count_business_unit_transfers(hr: Workforce) -> DataFrame:
    """Count department transfers per year by source and destination business unit."""
    assignments_df = _select_dated_events(
        hr.employee_job_events, "department_id"
    ).withColumnRenamed("effective_date", "valid_from")
    employee_window = Window.partitionBy("employee_id").orderBy("valid_from")
    return (
        hr.describe(assignments_df, JOB_EVENTS, ["business_unit"])
        .withColumn(
            "before",
            lag(struct("department_id", "business_unit")).over(employee_window),
        )
        .where("department_id <> before.department_id")
        .groupBy(
            year("valid_from").cast("long").alias("move_year"),
            col("before.business_unit").alias("from_business_unit"),
            col("business_unit").alias("to_business_unit"),
        )
        .agg(
            count("*").alias("move_count"),
            count_distinct("employee_id").alias("employee_count"),
        )
    )


def compute_pay_changes(hr: Workforce) -> DataFrame:
    """Compare each pay event with the employee's previous one. The change is null if the currencies differ."""
    employee_window = Window.partitionBy("employee_id").orderBy("effective_date")
    salary_change = expr(
        "if(currency_code = before.currency_code, salary_amount - before.salary_amount, null)"
    )
    return (
        _select_dated_events(
            hr.compensation_events, "change_reason", "currency_code", "salary_amount"
        )
        .withColumn(
            "before",
            lag(struct("effective_date", "currency_code", "salary_amount")).over(
                employee_window
            ),
        )
        .where("before is not null")
        .withColumns(
            {
                "previous_salary": col("before.salary_amount"),
                "days_since_previous": datediff(
                    "effective_date", "before.effective_date"
                ).cast("long"),
                "change_amount": salary_change.cast("decimal(19,2)"),
                "change_pct": percent(salary_change, col("before.salary_amount")),
            }
        )
        .drop("before")
    )


def compute_attribute_changes(hr: Workforce) -> DataFrame:
    """Return one row per employee version and attribute that changed from the previous version."""
    raw_df = hr.raw(EMPLOYEES).where(_HAS_EMPLOYEE_ID)
    versions_df = with_previous_version(
        raw_df, "employee_id", EMPLOYEE_ATTRIBUTES, "before", prepare=clean_employees
    )
    stack_args = ", ".join(
        f"'{name}', nullif(string(before.{name}), ''), nullif(string({name}), '')"
        for name in EMPLOYEE_ATTRIBUTES
    )
    return (
        versions_df.where("before is not null")
        .selectExpr(
            "employee_id",
            "change_ts as changed_at",
            f"stack({len(EMPLOYEE_ATTRIBUTES)}, {stack_args}) as (attribute_name, old_value, new_value)",
        )
        .where("old_value is distinct from new_value")
    )


def diff_surrogate_keys(before: Workforce, after: Workforce) -> DataFrame:
    """Compare each employee's surrogate key between two builds of the workforce domain."""

    def assign_surrogate_keys(build: tuple[Workforce, str]) -> DataFrame:
        hr, key_column = build
        return with_surrogate_key(
            hr.employees_current.select("employee_id"), ["employee_id"], key_column
        )

    old_keys_df, new_keys_df = run_concurrently(
        after.spark, assign_surrogate_keys, [(before, "old_key"), (after, "new_key")]
    )
    status = (
        when(isnull("old_key"), "added")
        .when(isnull("new_key"), "dropped")
        .when(col("old_key") == col("new_key"), "same")
        .otherwise("renumbered")
    )
    joined_df = null_safe_join(old_keys_df, new_keys_df, ["employee_id"], "full")
    return joined_df.select(
        "employee_id", "old_key", "new_key", status.alias("key_status")
    )
