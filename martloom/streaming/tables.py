"""Streaming jobs that each maintain a single stored table or run a single load."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from martloom.functions.dates import seconds_between
from martloom.operators.reductions import Reduction
from martloom.sources.landing import TARGET_ID_COLUMNS, load_lines
from martloom.sources.merge import merge_into
from martloom.sources.store import Store, Version
from martloom.streaming.sink import write_stream_to_store

LATE_AFTER_SECONDS = 24 * 60 * 60


def maintain_table(
    feed_df: DataFrame,
    store: Store,
    table: str,
    reduction: Reduction,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into a latest-row-per-key table or an SCD Type 2 history."""

    def merge_batch(version: Version, batch_df: DataFrame) -> None:
        merge_into(version, table, reduction, batch_df)

    return write_stream_to_store(feed_df, store, table, merge_batch, trigger_interval)


def maintain_loads(
    lines_df: DataFrame,
    store: Store,
    targets: Collection[str] = tuple(TARGET_ID_COLUMNS),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load each landing line into the store's raw tables exactly once, as it arrives."""
    return write_stream_to_store(
        lines_df,
        store,
        "landing",
        partial(load_lines, targets=targets),
        trigger_interval,
    )


def maintain_load_monitor(
    feed_df: DataFrame, store: Store, table: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track a feed's row count, missing source timestamps and latency per load date.

    The table has one row per day, so each micro-batch is simply aggregated with the stored metrics.
    The metrics are reset when the feed is reprocessed after a restore.
    """

    def update_metrics(version: Version, batch_df: DataFrame) -> None:
        delay_seconds = seconds_between(col("src_updated_at"), col("load_ts"))
        metrics_df = batch_df.select(
            col("load_ts").cast("date").alias("load_date"),
            lit(1).alias("row_count"),
            isnull("src_updated_at").cast("int").alias("untimed_rows"),
            when(delay_seconds > LATE_AFTER_SECONDS, 1).otherwise(0).alias("late_rows"),
            floor(delay_seconds).cast("long").alias("max_delay_seconds"),
        )
        metrics_df = (
            metrics_df.union(version.read(table)) if table in version else metrics_df
        )
        counts = [
            F.sum(name).alias(name)
            for name in ("row_count", "untimed_rows", "late_rows")
        ]
        max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
        version.replace(table, metrics_df.groupBy("load_date").agg(*counts, max_delay))

    return write_stream_to_store(
        feed_df,
        store,
        table,
        update_metrics,
        trigger_interval,
        start_over=lambda version: version.tables.pop(table, None),
    )
