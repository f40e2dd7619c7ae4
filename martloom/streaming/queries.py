"""Backfills that run a streaming job over entire raw tables in micro-batches and return the stored result.

Each backfill creates a new store in the shared scratch folder. To process live feeds continuously, pass
``read_feed`` streams and a persistent store to the ``maintain_`` functions instead.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martloom.defaults import AS_OF
from martloom.operators.reductions import LatestPerKey, Reduction
from martloom.plans.domain import Domain
from martloom.plans.finance.models import Finance
from martloom.plans.general.models import QUOTES
from martloom.plans.general.rates import select_two_way_rates, with_inverse_pairs
from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.staging import (
    EMPLOYEES,
    JOB_EVENTS,
    PAY_EVENTS,
    event_view,
    history_view,
    format_validity_bounds,
)
from martloom.session import run_concurrently
from martloom.sources.landing import (
    PROCESSED_LINES_TABLE,
    LANDING_LINES_TABLE,
    TARGET_ID_COLUMNS,
    count_lines_by_file,
)
from martloom.sources.raw import import_raw
from martloom.sources.scratch import new_scratch_path, releasing_scratch
from martloom.sources.store import Store, Version
from martloom.streaming.feeds import backfill_feed
from martloom.streaming.marts import maintain_marts
from martloom.streaming.tables import (
    maintain_load_monitor,
    maintain_loads,
    maintain_table,
)

DEFAULT_BATCHES = 3

BIDIRECTIONAL_RATES = LatestPerKey(
    ("rate_date", "from_currency", "to_currency", "is_reversed"),
    prepare=with_inverse_pairs,
)
"""A quote's direct and inverse rows share its load order, so a correction replaces both or neither."""


def _backfill_table(
    spark: SparkSession, data_dir: str, feed: str, reduction: Reduction, batches: int
) -> DataFrame:
    table = feed.removesuffix("_raw")
    store = Store(spark, new_scratch_path(spark, table))
    with releasing_scratch(spark):
        maintain_table(
            backfill_feed(spark, data_dir, feed, batches), store, table, reduction
        )
    return store.read(table)


def _backfill_marts(
    spark: SparkSession, data_dir: str, kind: type[Domain], batches: int, as_of: date
) -> Version:
    store = Store(spark, new_scratch_path(spark, kind.name))
    with releasing_scratch(spark):
        feed_dfs = run_concurrently(
            spark,
            lambda feed: backfill_feed(spark, data_dir, feed, batches),
            kind.feeds,
        )
        maintain_marts(
            kind, dict(zip(kind.feeds, feed_dfs)), store, as_of=as_of, drain=True
        )
    return store.current()


def stream_compensation_events(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Deduplicate pay events per employee and day. A late row replaces the stored one only if it ranks first."""
    return event_view(
        _backfill_table(
            spark, data_dir, PAY_EVENTS, Workforce.feeds[PAY_EVENTS], batches
        )
    )


def stream_currency_rates(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Maintain direct and inverse exchange rates, applying quote corrections as they arrive."""
    return select_two_way_rates(
        _backfill_table(spark, data_dir, QUOTES, BIDIRECTIONAL_RATES, batches)
    )


def stream_employees_history(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Maintain the employee history. Late-arriving records are inserted in change timestamp order."""
    staged_df = _backfill_table(
        spark, data_dir, EMPLOYEES, Workforce.feeds[EMPLOYEES], batches
    )
    return format_validity_bounds(history_view(staged_df))


def stream_hr_marts(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Maintain the five workforce marts from their five feeds, and return the employee dimension."""
    return _backfill_marts(spark, data_dir, Workforce, batches, as_of).read(
        "d_employee_current"
    )


def stream_budget_variance(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Maintain both finance marts from their three feeds, and return the budget variance by division."""
    version = _backfill_marts(spark, data_dir, Finance, batches, AS_OF)
    return Finance.published(version, data_dir).budget_variance_by_division


def stream_landing_load(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Load landing lines into copies of the raw tables, and count loaded and rejected lines per file."""
    store = Store(spark, new_scratch_path(spark, "landing"))
    version = store.current()
    import_raw(version, data_dir, TARGET_ID_COLUMNS)
    version.publish()
    with releasing_scratch(spark):
        maintain_loads(
            backfill_feed(spark, data_dir, LANDING_LINES_TABLE, batches), store
        )
    return count_lines_by_file(store.read(PROCESSED_LINES_TABLE))


def stream_load_monitor(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Maintain daily volume and latency metrics for job events."""
    store = Store(spark, new_scratch_path(spark, "monitor"))
    with releasing_scratch(spark):
        maintain_load_monitor(
            backfill_feed(spark, data_dir, JOB_EVENTS, batches),
            store,
            "job_event_loads",
        )
    return store.read("job_event_loads")
