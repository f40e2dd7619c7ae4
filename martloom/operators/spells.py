"""Build spells: effective-dated intervals of whole days during which a state applies.

Inputs have at most one row per key and day. The rows per key are therefore bounded by the number of
calendar days, so a window partitioned by key stays small regardless of the key's raw row count.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    date_sub,
    last,
    lead,
    lit,
    struct,
)

from martloom.operators.sequences import is_last

OPEN_END = "9999-12-31"


def build_effective_intervals(
    events: DataFrame, key: str, date_col: str, current_flag: str = "is_current"
) -> DataFrame:
    """Convert each event to an interval from its date (``valid_from``) to the day before the next (``valid_to``).

    An event with a null date sorts first. The last event is current and open-ended, even if it is
    future-dated. Adjacent intervals with equal values are not merged.
    """
    window = Window.partitionBy(key).orderBy(asc_nulls_first(date_col))
    valid_to = coalesce(
        date_sub(lead(date_col).over(window), 1), lit(OPEN_END).cast("date")
    )
    intervals = events.withColumns(
        {"valid_to": valid_to, current_flag: is_last().over(window)}
    )
    return intervals.withColumnRenamed(date_col, "valid_from")


def overlay(key: str, date_col: str, *timelines: DataFrame) -> DataFrame:
    """Intersect several timelines of dated events.

    Returns one row per key and date range (``valid_from`` to ``valid_to``) in which every timeline
    has started and none changes, with the attribute columns of all timelines. Events are merged in
    one sorted pass, which avoids a range join between spells.
    """
    struct_cols = [f"_timeline_{index}" for index in range(len(timelines))]
    packed_timelines = [
        timeline.select(
            key, date_col, struct(*timeline.drop(key, date_col).columns).alias(name)
        )
        for name, timeline in zip(struct_cols, timelines)
    ]
    events = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        packed_timelines,
    )
    window = Window.partitionBy(key).orderBy(asc_nulls_first(date_col))
    forward_filled = events.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in struct_cols}
    )
    # When several events share a date, all but the last produce empty intervals, which are dropped.
    spells = build_effective_intervals(forward_filled, key, date_col).where(
        "valid_from <= valid_to"
    )
    complete_spells = spells.where(
        " and ".join(f"{name} is not null" for name in struct_cols)
    )
    return complete_spells.select(
        key, "valid_from", "valid_to", *[f"{name}.*" for name in struct_cols]
    )
