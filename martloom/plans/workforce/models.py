"""Workforce staging models, marts and reports."""

from collections.abc import Collection, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from martloom.functions.dates import calendar_years_between
from martloom.functions.text import full_name
from martloom.operators.history import CloseOn, current_rows, build_scd2_history
from martloom.operators.intervals import point_in_time_join
from martloom.operators.masking import PiiTag
from martloom.operators.numbering import with_surrogate_key
from martloom.operators.spells import build_effective_intervals
from martloom.plans.domain import Domain
from martloom.plans.workforce import columns, policy, reports
from martloom.plans.workforce.staging import (
    DEPARTMENT_ATTRIBUTES,
    DEPARTMENTS,
    EMPLOYEES,
    FEEDS,
    JOB_ATTRIBUTES,
    JOB_EVENTS,
    JOBS,
    PAY_EVENTS,
    clean_employees,
    event_view,
    history_view,
    get_latest_events,
)
from martloom.session import run_concurrently
from martloom.sources.scratch import materialize_to_parquet, reliable_checkpoint


class _HistoryLookup(NamedTuple):
    """A point-in-time lookup from intervals to an SCD2 history: the join key and the columns to add."""

    column: str
    history: str
    brings: Mapping[str, str]
    """Maps each output column to its source column in the history."""
    full_name: str | None = None
    surrogate_key: str | None = None


# Join the largest history first, so the interval rows are still narrow when they are shuffled.
# The employee and manager lookups select the same two columns, so Spark computes that history once.
_HISTORY_LOOKUPS = (
    _HistoryLookup(
        "employee_id",
        EMPLOYEES,
        {"first_name": "first_name", "last_name": "last_name"},
        "employee_name",
    ),
    _HistoryLookup(
        "manager_employee_id",
        EMPLOYEES,
        {"_first": "first_name", "_last": "last_name"},
        "manager_name",
    ),
    _HistoryLookup(
        "department_id",
        DEPARTMENTS,
        {name: name for name in columns.DEPARTMENT_DETAIL_COLUMNS},
        None,
        "department_key",
    ),
    _HistoryLookup(
        "job_id",
        JOBS,
        {name: name for name in columns.JOB_DETAIL_COLUMNS},
        None,
        "job_key",
    ),
)
_INTERVAL_KEY = ("employee_id", "valid_from")


def _get_required_lookups(required_cols: Collection[str]) -> list[_HistoryLookup]:
    return [
        lookup
        for lookup in _HISTORY_LOOKUPS
        if not {lookup.full_name, lookup.surrogate_key, *lookup.brings}.isdisjoint(
            required_cols
        )
    ]


def _build_event_intervals(events_df: DataFrame, current_flag: str) -> DataFrame:
    return build_effective_intervals(
        events_df.drop("src_updated_at", "load_ts"),
        "employee_id",
        "effective_date",
        current_flag,
    )


class Workforce(Domain):
    """The HR domain: employee, department and job histories, job and pay intervals, five marts and five reports."""

    name = "hr"
    feeds = FEEDS
    references = {
        JOB_EVENTS: ("manager_employee_id", "department_id", "job_id"),
        PAY_EVENTS: ("currency_code",),
    }
    staging = (
        "employees_base",
        "departments_base",
        "jobs_base",
        "employees_history",
        "departments_history",
        "jobs_history",
        "employees_current",
        "departments_current",
        "jobs_current",
        "employee_job_events",
        "compensation_events",
        "employee_job_history",
        "employee_comp_history",
        "employee_current_snapshot",
    )
    mart_waves = (
        ("d_department_current", "d_job_current"),
        ("d_employee_current",),
        ("f_employee_job_history", "f_employee_comp_history"),
    )
    mart_feeds = {
        "d_department_current": (DEPARTMENTS,),
        "d_job_current": (JOBS,),
        "d_employee_current": tuple(FEEDS),
        "f_employee_job_history": (EMPLOYEES, DEPARTMENTS, JOBS, JOB_EVENTS),
        "f_employee_comp_history": tuple(FEEDS),
    }
    reports = (
        "employee_roster",
        "headcount_by_department",
        "manager_span_of_control",
        "compensation_current",
        "tenure_by_department",
    )
    sorted_by_personal_data = ("manager_span_of_control",)
    freshness = "5 minutes"
    keeps_spells = False
    """Whether fact builds materialize their enriched intervals to scratch, making the staging model a plain scan."""

    def tags(self, model: str) -> Mapping[str, PiiTag]:
        return policy.derive_model_tags(model)

    def share_inputs(self) -> None:
        """Checkpoint the three histories and the job and pay intervals, as each is used by at least two marts."""

        def checkpoint_feed(feed: str) -> None:
            if feed == JOB_EVENTS:
                self.open_job_spells = self.numbered_job_spells.where("is_current_job")
            elif feed == PAY_EVENTS:
                self.open_pay_spells = self.numbered_pay_spells.where("is_current_comp")
            else:
                self._share_history(feed)
                self.set_up(self._numbered_from(feed))

        run_concurrently(self.spark, checkpoint_feed, self.feeds)

    def take_over(self, other: Self, feeds: Collection[str]) -> None:
        super().take_over(other, feeds)
        if EMPLOYEES in feeds and "numbered_employees" in vars(other):
            self.numbered_employees = other.numbered_employees

    def _share_history(self, feed: str) -> None:
        if feed not in self._materialized:
            self._staged[feed] = reliable_checkpoint(
                self.versions(feed).drop("raw_sk", "raw_row_id", "attr_hash")
            )
            self._materialized.add(feed)

    def _numbered_from(self, feed: str) -> str:
        """Return the name of the property that maps a history's natural keys to surrogate keys."""
        employee_key_source = (
            "d_employee_current"
            if "d_employee_current" in self.stored_marts
            else "numbered_employees"
        )
        return {
            EMPLOYEES: employee_key_source,
            DEPARTMENTS: "d_department_current",
            JOBS: "d_job_current",
        }[feed]

    # Staging

    def versions(self, feed: str) -> DataFrame:
        """Return the employee, department or job history with the columns needed for point-in-time joins."""
        return self.staged(feed).where("is_version")

    @cached_property
    def employees_base(self) -> DataFrame:
        return self.cleaned(EMPLOYEES).drop("raw_sk")

    @cached_property
    def departments_base(self) -> DataFrame:
        return self.cleaned(DEPARTMENTS).drop("raw_sk")

    @cached_property
    def jobs_base(self) -> DataFrame:
        return self.cleaned(JOBS).drop("raw_sk")

    @cached_property
    def employees_history(self) -> DataFrame:
        return history_view(self.staged(EMPLOYEES))

    @cached_property
    def employees_history_gapless(self) -> DataFrame:
        raw_df = self.raw(EMPLOYEES)
        hot_keys = self.hot(EMPLOYEES, "employee_id")
        return history_view(
            build_scd2_history(
                raw_df,
                "employee_id",
                CloseOn.NEXT_CHANGE,
                prepare=clean_employees,
                hot=hot_keys,
            )
        )

    @cached_property
    def departments_history(self) -> DataFrame:
        return history_view(self.staged(DEPARTMENTS))

    @cached_property
    def jobs_history(self) -> DataFrame:
        return history_view(self.staged(JOBS))

    @cached_property
    def employees_current(self) -> DataFrame:
        return current_rows(self.employees_history)

    @cached_property
    def departments_current(self) -> DataFrame:
        return current_rows(self.departments_history)

    @cached_property
    def jobs_current(self) -> DataFrame:
        return current_rows(self.jobs_history)

    @cached_property
    def employee_job_events(self) -> DataFrame:
        return event_view(self.staged(JOB_EVENTS))

    @cached_property
    def compensation_events(self) -> DataFrame:
        return event_view(self.staged(PAY_EVENTS))

    # Effective-dated intervals (spells)

    @cached_property
    def job_spells(self) -> DataFrame:
        return _build_event_intervals(self.employee_job_events, "is_current_job")

    @cached_property
    def pay_spells(self) -> DataFrame:
        return _build_event_intervals(self.compensation_events, "is_current_comp")

    @cached_property
    def open_job_spells(self) -> DataFrame:
        return get_latest_events(JOB_EVENTS, self.raw(JOB_EVENTS))

    @cached_property
    def open_pay_spells(self) -> DataFrame:
        return get_latest_events(PAY_EVENTS, self.raw(PAY_EVENTS))

    def describe(
        self, intervals_df: DataFrame, feed: str, required_cols: Collection[str]
    ) -> DataFrame:
        """Enrich the intervals of ``feed`` with employee, job, department and manager attributes as of their start.

        Only histories that supply one of ``required_cols`` are joined. Spark cannot prune an unused
        range join because it does not know that the intervals never overlap. A required department or
        job surrogate key is added in the same join, so the intervals are shuffled once per dimension.
        """
        for lookup in _get_required_lookups(required_cols):
            surrogate_keys_df = None
            if lookup.surrogate_key in required_cols:
                surrogate_keys_df = getattr(
                    self, self._numbered_from(lookup.history)
                ).select(lookup.column, lookup.surrogate_key)
            intervals_df = point_in_time_join(
                intervals_df,
                self.versions(lookup.history),
                lookup.column,
                "valid_from",
                [expr(f"{source} as {name}") for name, source in lookup.brings.items()],
                history_key=self.feeds[lookup.history].key,
                timeless=surrogate_keys_df,
                hot=self.hot(feed, lookup.column),
                long=self.long_histories(lookup.history, feed),
                row_id=_INTERVAL_KEY,
            )
            if lookup.full_name:
                intervals_df = intervals_df.withColumn(
                    lookup.full_name, full_name(*lookup.brings)
                )
        return intervals_df

    @cached_property
    def employee_job_history(self) -> DataFrame:
        self.set_up("job_spells", EMPLOYEES, DEPARTMENTS, JOBS)
        return self.describe(
            self.job_spells, JOB_EVENTS, columns.JOB_HISTORY_COLUMNS
        ).select(*columns.JOB_HISTORY_COLUMNS)

    @cached_property
    def employee_comp_history(self) -> DataFrame:
        self.set_up("pay_spells", EMPLOYEES)
        return self.describe(self.pay_spells, PAY_EVENTS, columns.NAME_COLUMNS).select(
            *columns.PAY_HISTORY_COLUMNS
        )

    # Current employees

    def staff(self, *output_cols: str) -> DataFrame:
        """Select ``output_cols`` from the employee dimension, with one row per current employee.

        Reads the stored dimension if it exists. Otherwise computes only the feeds, joins and
        surrogate keys that these columns depend on.
        """
        if "d_employee_current" in self.stored_marts:
            return self.d_employee_current.select(*output_cols)

        def build_select_exprs(column_map: Mapping[str, str]) -> list[str]:
            return [
                f"{source} as {name}"
                for name, source in column_map.items()
                if name in output_cols
            ]

        key_cols = [
            name for name in ("department_key", "job_key") if name in output_cols
        ]
        job_exprs = build_select_exprs(columns.CURRENT_JOB_COLUMN_MAP) + key_cols
        pay_exprs = build_select_exprs(columns.CURRENT_PAY_COLUMN_MAP)
        job_source_cols = [
            source
            for name, source in columns.CURRENT_JOB_COLUMN_MAP.items()
            if name in output_cols
        ]
        interval_inputs = [
            name
            for name, exprs in (
                ("open_job_spells", job_exprs),
                ("open_pay_spells", pay_exprs),
            )
            if exprs
        ]
        self.set_up(
            EMPLOYEES,
            *interval_inputs,
            *[lookup.history for lookup in _get_required_lookups(job_source_cols)],
        )

        employees_df = (
            self.numbered_employees
            if "employee_key" in output_cols
            else self.employees_current
        )
        if pay_exprs:
            employees_df = employees_df.join(
                self.open_pay_spells.selectExpr("employee_id", *pay_exprs),
                "employee_id",
                "left",
            )
        if job_exprs:
            current_jobs_df = self.describe(
                self.open_job_spells, JOB_EVENTS, job_source_cols + key_cols
            )
            employees_df = employees_df.join(
                current_jobs_df.selectExpr("employee_id", *job_exprs),
                "employee_id",
                "left",
            )
        years_of_service = calendar_years_between(col("hire_date"), lit(self.as_of))
        return employees_df.withColumns(
            {"employee_name": full_name(), "years_of_service": years_of_service}
        ).select(*output_cols)

    def active_staff(self, *output_cols: str) -> DataFrame:
        """Select ``output_cols`` for active employees, stripping the ``current_`` prefix from column names."""
        active_df = self.staff("is_active", *output_cols).where("is_active")
        return active_df.selectExpr(
            *[f"{name} as {name.removeprefix('current_')}" for name in output_cols]
        )

    @cached_property
    def employee_current_snapshot(self) -> DataFrame:
        return self.staff(*columns.SNAPSHOT_COLUMNS)

    # Marts. Surrogate keys are assigned before any joins, while the rows are still narrow.

    @cached_property
    def numbered_employees(self) -> DataFrame:
        self._share_history(EMPLOYEES)
        employees_df = self.employees_current.select(
            "employee_id", "first_name", "last_name", *columns.PERSONAL_DETAIL_COLUMNS
        )
        return with_surrogate_key(employees_df, ["employee_id"], "employee_key")

    def _numbered_spells(self, feed: str, current_flag: str, key_col: str) -> DataFrame:
        """Deduplicate events, build intervals and assign surrogate keys with one range shuffle by employee."""
        if feed in self._materialized:
            events_df = self.staged(feed)
        else:
            events_df = self.feeds[feed].build(
                self.raw(feed), self.hot(feed, "employee_id"), in_ranges=True
            )
        return with_surrogate_key(
            _build_event_intervals(event_view(events_df), current_flag),
            _INTERVAL_KEY,
            key_col,
        )

    @cached_property
    def numbered_job_spells(self) -> DataFrame:
        return self._numbered_spells(
            JOB_EVENTS, "is_current_job", "employee_job_history_key"
        )

    @cached_property
    def numbered_pay_spells(self) -> DataFrame:
        return self._numbered_spells(
            PAY_EVENTS, "is_current_comp", "employee_comp_history_key"
        )

    @cached_property
    def d_department_current(self) -> DataFrame:
        departments_df = self.departments_current.select(
            "department_id", *DEPARTMENT_ATTRIBUTES
        )
        return with_surrogate_key(departments_df, ["department_id"], "department_key")

    @cached_property
    def d_job_current(self) -> DataFrame:
        return with_surrogate_key(
            self.jobs_current.select("job_id", *JOB_ATTRIBUTES), ["job_id"], "job_key"
        )

    def _set_up_keys(self, *extra_inputs: str) -> None:
        self.set_up(
            *map(self._numbered_from, (EMPLOYEES, DEPARTMENTS, JOBS)), *extra_inputs
        )

    @cached_property
    def d_employee_current(self) -> DataFrame:
        self._set_up_keys("open_job_spells", "open_pay_spells")
        return self.staff(*columns.EMPLOYEE_DIMENSION_COLUMNS)

    def _fact(
        self,
        intervals_df: DataFrame,
        fact_cols: Sequence[str],
        staging_model: str,
        staging_cols: Sequence[str],
    ) -> DataFrame:
        """Select ``fact_cols`` from enriched intervals, also materializing ``staging_model`` if ``keeps_spells`` is set."""
        if self.keeps_spells:
            intervals_df = materialize_to_parquet(
                intervals_df.select(*dict.fromkeys([*fact_cols, *staging_cols]))
            )
            setattr(self, staging_model, intervals_df.select(*staging_cols))
        return intervals_df.select(*fact_cols)

    @cached_property
    def f_employee_job_history(self) -> DataFrame:
        self._set_up_keys("numbered_job_spells")
        intervals_df = self.numbered_job_spells.join(
            self.staff("employee_id", "employee_key"), "employee_id", "left"
        )
        intervals_df = self.describe(intervals_df, JOB_EVENTS, columns.JOB_FACT_COLUMNS)
        return self._fact(
            intervals_df,
            columns.JOB_FACT_COLUMNS,
            "employee_job_history",
            columns.JOB_HISTORY_COLUMNS,
        )

    @cached_property
    def f_employee_comp_history(self) -> DataFrame:
        self._set_up_keys("numbered_pay_spells")
        current_keys_df = self.staff("employee_id", *columns.DIMENSION_KEYS)
        intervals_df = self.numbered_pay_spells.join(
            current_keys_df, "employee_id", "left"
        )
        intervals_df = self.describe(intervals_df, PAY_EVENTS, ["employee_name"])
        return self._fact(
            intervals_df,
            columns.PAY_FACT_COLUMNS,
            "employee_comp_history",
            columns.PAY_HISTORY_COLUMNS,
        )

    # Reports

    @cached_property
    def employee_roster(self) -> DataFrame:
        return reports.build_roster_report(self.active_staff)

    @cached_property
    def headcount_by_department(self) -> DataFrame:
        return reports.build_headcount_report(self.active_staff)

    @cached_property
    def manager_span_of_control(self) -> DataFrame:
        return reports.build_span_of_control_report(self.active_staff)

    @cached_property
    def compensation_current(self) -> DataFrame:
        return reports.build_salary_report(self.active_staff)

    @cached_property
    def tenure_by_department(self) -> DataFrame:
        return reports.build_tenure_report(self.active_staff, self.as_of)
