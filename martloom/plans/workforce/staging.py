"""Clean the five workforce feeds and stage them as SCD Type 2 histories and deduplicated daily events."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lower, trim, upper

from martloom.functions.dates import timestamp_text
from martloom.functions.text import capitalize_words, standardize
from martloom.operators.history import ARRIVAL_ORDER, with_change_hash
from martloom.operators.latest import latest_per_key
from martloom.operators.reductions import LatestPerKey, Scd2History

EMPLOYEES = "employees_raw"
DEPARTMENTS = "departments_raw"
JOBS = "jobs_raw"
JOB_EVENTS = "employee_job_events_raw"
PAY_EVENTS = "compensation_events_raw"

# SCD2 tracked attributes, in hash order. A change to any of them creates a new version.
EMPLOYEE_ATTRIBUTES = (
    "first_name",
    "last_name",
    "gender",
    "ethnicity",
    "date_of_birth",
    "hire_date",
    "termination_date",
    "employment_status",
    "employment_type",
    "email",
)
DEPARTMENT_ATTRIBUTES = (
    "department_name",
    "cost_center",
    "business_unit",
    "manager_employee_id",
    "active_flag",
)
JOB_ATTRIBUTES = (
    "job_title",
    "job_family",
    "job_level",
    "exempt_flag",
    "grade_band",
    "fte_standard_hours",
)


def clean_employees(raw: DataFrame) -> DataFrame:
    """Standardize case, flag active employees and add the change timestamp and hash. Values are not trimmed."""
    rules = {
        "first_name": capitalize_words,
        "last_name": capitalize_words,
        "gender": upper,
        "employment_status": upper,
        "employment_type": upper,
        "email": lower,
    }
    cleaned_df = standardize(raw, rules).selectExpr(
        "raw_sk",
        "raw_row_id",
        "employee_id",
        *EMPLOYEE_ATTRIBUTES,
        "employment_status <=> 'ACTIVE' and termination_date is null as is_active",
        "src_updated_at",
        "load_ts",
    )
    return with_change_hash(cleaned_df, EMPLOYEE_ATTRIBUTES)


def clean_departments(raw: DataFrame) -> DataFrame:
    """Trim names, uppercase the cost center and add the change timestamp and hash."""
    rules = {"department_name": trim, "cost_center": upper, "business_unit": trim}
    return with_change_hash(standardize(raw, rules), DEPARTMENT_ATTRIBUTES)


def clean_jobs(raw: DataFrame) -> DataFrame:
    """Trim title and family, uppercase level and band and add the change timestamp and hash."""
    rules = {
        "job_title": trim,
        "job_family": trim,
        "job_level": upper,
        "grade_band": upper,
    }
    return with_change_hash(standardize(raw, rules), JOB_ATTRIBUTES)


def clean_job_events(raw: DataFrame) -> DataFrame:
    return standardize(raw, {"location_code": upper, "event_type": upper})


def clean_pay_events(raw: DataFrame) -> DataFrame:
    return standardize(raw, {"currency_code": upper, "change_reason": upper})


def _latest_per_employee_and_day(
    clean_fn: Callable[[DataFrame], DataFrame],
) -> LatestPerKey:
    """Deduplicate by employee and effective date, keeping the latest source update regardless of arrival time."""
    return LatestPerKey(
        ("employee_id", "effective_date"),
        ("src_updated_at", *ARRIVAL_ORDER),
        clean_fn,
        clustered=True,
    )


FEEDS = {
    EMPLOYEES: Scd2History("employee_id", clean_employees),
    DEPARTMENTS: Scd2History("department_id", clean_departments),
    JOBS: Scd2History("job_id", clean_jobs),
    JOB_EVENTS: _latest_per_employee_and_day(clean_job_events),
    PAY_EVENTS: _latest_per_employee_and_day(clean_pay_events),
}


def get_latest_events(feed: str, raw: DataFrame) -> DataFrame:
    """Return each employee's latest event in ``raw``, with its effective date as ``valid_from``.

    Undated events are treated as the oldest. The result matches each employee's last row in the
    staged feed, but is computed in one step without sorting all earlier dates.
    """
    reduction = FEEDS[feed]
    order_by = ("is_dated", "effective_date", *reduction.order_by)
    flagged_df = raw.withColumn("is_dated", isnotnull("effective_date"))
    latest_df = latest_per_key(flagged_df, ["employee_id"], order_by, in_key_order=True)
    return reduction.prepare(latest_df).selectExpr(
        f"* except ({', '.join(order_by)})", "effective_date as valid_from"
    )


def event_view(staged_df: DataFrame) -> DataFrame:
    """Return staged events without the raw row ids, which are only used as deduplication tiebreakers."""
    return staged_df.drop("raw_sk", "raw_row_id")


def history_view(staged_df: DataFrame) -> DataFrame:
    """Return the versions of a staged SCD2 history: key and attributes, then validity and audit columns."""
    metadata_columns = [
        "valid_from",
        "valid_to",
        "is_current",
        "src_updated_at",
        "load_ts",
    ]
    internal_columns = [
        "raw_sk",
        "raw_row_id",
        "change_ts",
        "attr_hash",
        "history_start",
        "is_version",
    ]
    business_columns = [
        name
        for name in staged_df.columns
        if name not in metadata_columns + internal_columns
    ]
    return staged_df.where("is_version").select(*business_columns, *metadata_columns)


def format_validity_bounds(history_df: DataFrame) -> DataFrame:
    """Format validity bounds as strings for clients such as pandas that cannot represent the year 9999."""
    return standardize(
        history_df, {"valid_from": timestamp_text, "valid_to": timestamp_text}
    )
