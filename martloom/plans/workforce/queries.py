"""Workforce queries over a directory of raw tables.

Queries that persist a table write under ``output_root``, which defaults to a new shared scratch directory.
"""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martloom.defaults import AS_OF, BOOKS_CLOSED_DATE
from martloom.plans.general.models import General
from martloom.plans.refresh import refresh_domain, publish_mart
from martloom.plans.workforce import estimates, organisation, privacy, timelines
from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.policy import ROLE_ACCESS, access_of
from martloom.plans.workforce.staging import (
    EMPLOYEES,
    PAY_EVENTS,
    format_validity_bounds,
)
from martloom.sources.scratch import new_scratch_path
from martloom.sources.store import Store


def employees_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw employee records with normalized casing, a change timestamp and an attribute hash."""
    return Workforce.from_folder(spark, data_dir).employees_base


def departments_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw department records, cleaned, with a change timestamp and an attribute hash."""
    return Workforce.from_folder(spark, data_dir).departments_base


def jobs_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw job role records, cleaned, with a change timestamp and an attribute hash."""
    return Workforce.from_folder(spark, data_dir).jobs_base


def employees_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 employee history. A record resent unchanged closes a version without opening a new one."""
    return format_validity_bounds(
        Workforce.from_folder(spark, data_dir).employees_history
    )


def employees_history_gapless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 employee history without gaps, closing each version only when an attribute changes."""
    return format_validity_bounds(
        Workforce.from_folder(spark, data_dir).employees_history_gapless
    )


def departments_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 department history with validity intervals."""
    return format_validity_bounds(
        Workforce.from_folder(spark, data_dir).departments_history
    )


def jobs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 job role history with validity intervals."""
    return format_validity_bounds(Workforce.from_folder(spark, data_dir).jobs_history)


def employees_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each employee, including terminated employees."""
    return format_validity_bounds(
        Workforce.from_folder(spark, data_dir).employees_current
    )


def departments_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each department, including closed departments."""
    return format_validity_bounds(
        Workforce.from_folder(spark, data_dir).departments_current
    )


def jobs_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each job role."""
    return format_validity_bounds(Workforce.from_folder(spark, data_dir).jobs_current)


def employee_job_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate job events by employee and effective date, keeping the latest source update."""
    return Workforce.from_folder(spark, data_dir).employee_job_events


def compensation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pay events by employee and effective date, keeping the latest source update."""
    return Workforce.from_folder(spark, data_dir).compensation_events


def employee_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job intervals with employee, job, department and manager attributes as of their start date."""
    return Workforce.from_folder(spark, data_dir).employee_job_history


def employee_comp_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pay intervals with the employee's name as of their start date."""
    return Workforce.from_folder(spark, data_dir).employee_comp_history


def employee_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current employees with their current job and pay. Looked-up names are as of the latest job event."""
    return Workforce.from_folder(spark, data_dir).employee_current_snapshot


def d_department_current(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the department dimension: current versions with surrogate keys assigned in id order."""
    return publish_mart(Workforce, "d_department_current", spark, data_dir, output_root)


def d_job_current(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the job dimension: current versions with surrogate keys assigned in id order."""
    return publish_mart(Workforce, "d_job_current", spark, data_dir, output_root)


def d_employee_current(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the employee dimension: the current snapshot with three surrogate keys and years of service."""
    return publish_mart(
        Workforce, "d_employee_current", spark, data_dir, output_root, as_of
    )


def f_employee_job_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the job fact table: intervals with a surrogate key and their own department and job keys."""
    return publish_mart(
        Workforce, "f_employee_job_history", spark, data_dir, output_root
    )


def f_employee_comp_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the pay fact table: intervals with a surrogate key and the employee's current department and job keys."""
    return publish_mart(
        Workforce, "f_employee_comp_history", spark, data_dir, output_root
    )


def employee_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active employees with their current assignment, manager and pay."""
    return Workforce.from_folder(spark, data_dir).employee_roster


def headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active employees by department name."""
    return Workforce.from_folder(spark, data_dir).headcount_by_department


def manager_span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active direct reports by manager name, grouping those without one under UNASSIGNED."""
    return Workforce.from_folder(spark, data_dir).manager_span_of_control


def compensation_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and mean, minimum and maximum salary per department and job family."""
    return Workforce.from_folder(spark, data_dir).compensation_current


def tenure_by_department(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the average tenure in days of active employees per department."""
    return Workforce.from_folder(spark, data_dir, as_of).tenure_by_department


def workforce_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2021, 6, 30)
) -> DataFrame:
    """Reconstruct the roster as of ``day`` from all available data, including late-arriving rows."""
    return timelines.get_workforce_as_of(Workforce.from_folder(spark, data_dir), day)


def headcount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active headcount per department for every month end in the date dimension."""
    calendar_df = General.from_folder(spark, data_dir).date_dimension
    return timelines.compute_month_end_headcount(
        Workforce.from_folder(spark, data_dir), calendar_df
    )


def headcount_restatement(
    spark: SparkSession, data_dir: str, cutoff: date = BOOKS_CLOSED_DATE
) -> DataFrame:
    """Compute the change in closing headcount caused by rows that arrived after the books closed."""
    return timelines.compute_restated_headcount(
        Workforce.from_folder(spark, data_dir), cutoff
    )


def job_pay_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's timeline of intervals with the pay, job and department in effect during each."""
    return timelines.build_job_and_pay_intervals(Workforce.from_folder(spark, data_dir))


def turnover_by_fiscal_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hires, terminations and their running net total per employment type and fiscal quarter."""
    return timelines.compute_turnover(Workforce.from_folder(spark, data_dir))


def department_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee transfers between business units per year."""
    return timelines.count_business_unit_transfers(
        Workforce.from_folder(spark, data_dir)
    )


def pay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed time and the change in pay between consecutive pay events."""
    return timelines.compute_pay_changes(Workforce.from_folder(spark, data_dir))


def employee_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with the old and new value of every employee attribute change."""
    return timelines.compute_attribute_changes(Workforce.from_folder(spark, data_dir))


def employee_key_remap(
    spark: SparkSession, data_dir: str, cutoff: date = BOOKS_CLOSED_DATE
) -> DataFrame:
    """Map employee surrogate keys as of ``cutoff`` to their current values, for repairing old extracts."""
    hr = Workforce.from_folder(spark, data_dir)
    return timelines.diff_surrogate_keys(hr.known_before(cutoff), hr)


def reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root of each employee's reporting chain and whether the chain is valid, broken or cyclic."""
    return organisation.resolve_reporting_chains(Workforce.from_folder(spark, data_dir))


def manager_total_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct and indirect reports and the hierarchy levels below each manager."""
    return organisation.compute_total_spans(Workforce.from_folder(spark, data_dir))


def salary_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th salary percentiles per job family and currency."""
    return estimates.estimate_salary_percentiles(Workforce.from_folder(spark, data_dir))


def distinct_staff_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employees with job events by location, by year, by both and overall."""
    return estimates.estimate_distinct_employees(Workforce.from_folder(spark, data_dir))


def salary_benchmark_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each salary with a log-linear fit on job family, job level and currency."""
    return estimates.compute_salary_benchmarks(Workforce.from_folder(spark, data_dir))


def attrition_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = BOOKS_CLOSED_DATE
) -> DataFrame:
    """Backtest attrition risk, returning scores from the data available at ``cutoff`` and the actual outcomes."""
    return estimates.score_attrition_risk(
        Workforce.from_folder(spark, data_dir), cutoff
    )


def pii_tag_audit(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the raw PII tables with their column tags, then audit the stored tables."""
    store = Store(spark, output_root or new_scratch_path(spark, "tagged"))
    privacy.publish_tagged_tables(
        Workforce.from_folder(spark, data_dir, verify=True), store
    )
    return privacy.audit_stored_tags(store)


def _extract(
    spark: SparkSession, data_dir: str, model: str, role: str, output_root: str | None
) -> DataFrame:
    root = output_root or new_scratch_path(spark, "extracts")
    hr = Workforce.from_folder(spark, data_dir, verify=True)
    return privacy.write_extracts(hr, model, [role], root)[access_of(role)]


def employees_masked_extracts(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    roles: Iterable[str] = tuple(ROLE_ACCESS),
) -> DataFrame:
    """Write one extract of the raw employee records per access level and return their union."""
    root = output_root or new_scratch_path(spark, "extracts")
    extracts = privacy.write_extracts(
        Workforce.from_folder(spark, data_dir, verify=True), EMPLOYEES, roles, root
    )
    labelled_dfs = [
        df.select(lit(access.value).alias("access_level"), "*")
        for access, df in extracts.items()
    ]
    return reduce(DataFrame.union, labelled_dfs)


def compensation_masked_extract(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    role: str = "analyst",
) -> DataFrame:
    """Write the raw pay events masked for ``role``. Salary and bonus values are only written with full access."""
    return _extract(spark, data_dir, PAY_EVENTS, role, output_root)


def employee_mart_masked(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    role: str = "manager",
) -> DataFrame:
    """Write the employee dimension for ``role``. It is built from unmasked data and masked as the last step."""
    return _extract(spark, data_dir, "d_employee_current", role, output_root)


def hr_models_masked_by_role(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    roles: Iterable[str] = tuple(ROLE_ACCESS),
) -> DataFrame:
    """Refresh the marts, create masked views of all models for each role and report their PII exposure."""
    hr = Workforce.from_folder(spark, data_dir, verify=True)
    hr.keeps_spells = True
    refresh_domain(hr, Store(spark, output_root or new_scratch_path(spark, hr.name)))
    return privacy.create_and_audit_role_views(hr, roles)
