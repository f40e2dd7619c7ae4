"""Range joins between dates and the intervals that contain them.

A join on the key alone compares every event of a key with every interval of that key. For keys with
many intervals, days are assigned to bins round-robin, and each interval is replicated only to the bins
of the days it covers. An event is then compared with just the few intervals in its bin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    lead,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from martloom.functions.dates import ceil_to_date
from martloom.operators.lookup import lookup_dimension
from martloom.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    fits_broadcast,
    fits_one_task,
    hot_key_threshold,
    probe_keys,
)

_NUM_BINS = 128
_HOT_ROWS_PER_LONG_HISTORY = 200
# Sentinel epoch days outside the range of valid dates. An event with a null date is treated as preceding all spans.
_BEFORE_ALL_DAYS = -(2**32)
_AFTER_ALL_DAYS = 2**32


def long_history_threshold(spark: SparkSession) -> int:
    """Return the approximate interval count at which a key is binned, which limits comparisons per event."""
    return max(2, hot_key_threshold(spark) // _HOT_ROWS_PER_LONG_HISTORY)


def _explode_to_bins(
    intervals: DataFrame, start: Column, end: Column, num_bins: Column
) -> DataFrame:
    """Explode each non-empty integer range into one row per bin that it overlaps."""
    exploded = intervals.withColumn(
        "_lane", explode(sequence(start, least(end, start + (num_bins - 1))))
    )
    return exploded.withColumn("_lane", pmod("_lane", num_bins))


def join_points_to_ranges(
    ranges: DataFrame, start: Column, end: Column, points: DataFrame, point: Column
) -> DataFrame:
    """Join each inclusive integer range to the distinct calendar points that it contains."""
    num_bins = lit(_NUM_BINS)
    binned = _explode_to_bins(ranges.where(start <= end), start, end, num_bins)
    return binned.join(
        points, (col("_lane") == pmod(point, num_bins)) & point.between(start, end)
    ).drop("_lane")


def _fill_span_gaps(spans: DataFrame, timeless: DataFrame, key: str) -> DataFrame:
    """Fill all gaps around each key's spans with new spans, and add its ``timeless`` columns to every span.

    Each window partition holds at most one row per calendar day.
    """
    static_cols = [name for name in timeless.columns if name != key]
    span_cols = [
        name for name in spans.columns if name not in (key, "first_day", "last_day")
    ]
    combined = spans.unionByName(
        timeless.withColumn("first_day", lit(_AFTER_ALL_DAYS)), allowMissingColumns=True
    )
    latest_first = Window.partitionBy(key).orderBy(desc("first_day"))
    combined = combined.withColumns(
        {"_gap": lead(col("last_day") + 1, 1, _BEFORE_ALL_DAYS).over(latest_first)}
        | {name: first(name).over(latest_first) for name in static_cols}
    )
    span_and_gap = "stack(2, true, first_day, last_day, false, _gap, first_day - 1) as (_is_own, _from, _to)"
    span_values = [when(col("_is_own"), col(name)).alias(name) for name in span_cols]
    bounds = expr("_from as first_day"), expr("_to as last_day")
    return (
        combined.selectExpr("*", span_and_gap)
        .where("_from <= _to")
        .select(key, *span_values, *static_cols, *bounds)
    )


def interval_lookup(
    events: DataFrame,
    spans: DataFrame,
    key: str,
    date_col: str,
    *,
    timeless: DataFrame | None = None,
    hot: HotKeys | None = None,
    long: HotKeys | None = None,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Left join each event to the span of its key that contains ``date_col``, adding the span's attributes.

    A key's spans run from ``first_day`` to ``last_day`` and must be non-empty and non-overlapping.
    ``timeless`` holds one row of static attributes per key, which is joined regardless of the date
    and without an additional shuffle of the events.

    ``hot`` and ``row_id`` describe the events, as in ``lookup_dimension``. ``long`` holds the keys to
    bin, those with at least ``long_history_threshold`` spans; if omitted, they are sampled from ``spans``.
    """
    if timeless is not None and fits_broadcast(timeless):
        events = lookup_dimension(events, timeless, key)
        timeless = None
    if long is None:
        key_threshold = key, long_history_threshold(spans.sparkSession)
        long = (
            NO_HOT_KEYS
            if fits_one_task(events)
            else probe_keys(spans, [key_threshold])[0]
        )
    spans = spans.withColumns(
        {name: unix_date(name).cast("long") for name in ("first_day", "last_day")}
    )
    if timeless is not None:
        spans = _fill_span_gaps(spans, timeless, key)
    epoch_day = coalesce(unix_date(date_col), lit(_BEFORE_ALL_DAYS))
    start = col("first_day")
    end = col("last_day")
    conditions = [epoch_day.between(start, end)]
    if long:
        num_bins = least("_lanes", lit(_NUM_BINS))
        spans = _explode_to_bins(
            long.with_piece_count(spans, key, "_lanes"), start, end, num_bins
        ).drop("_lanes")
        events = long.with_piece_count(events, key, "_lanes").withColumn(
            "_event_lane", pmod(epoch_day, num_bins)
        )
        conditions.append(expr("_event_lane = _lane"))
    joined = lookup_dimension(
        events, spans, key, where=conditions, hot=hot, row_id=row_id
    )
    return joined.drop("first_day", "last_day", "_lane", "_lanes", "_event_lane")


def to_day_spans(
    history: DataFrame, columns: Sequence[Column | str], clamp: bool = False
) -> DataFrame:
    """Convert versions to the date ranges (``first_day`` to ``last_day``) on which they are valid at 00:00:00.

    Versions that do not include a midnight are dropped, leaving at most one per key and day. With
    ``clamp``, the version valid at the start of a key's history also covers all earlier days.
    """
    first_day = ceil_to_date(col("valid_from"))
    if clamp:
        is_first_version = expr("valid_from = history_start and valid_from <= valid_to")
        first_day = when(is_first_version, expr("date '0001-01-01'")).otherwise(
            first_day
        )
    spans = history.select(
        *columns, first_day.alias("first_day"), expr("date(valid_to) as last_day")
    )
    return spans.where("first_day <= last_day")


def point_in_time_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[Column | str],
    *,
    history_key: str | None = None,
    clamp: bool = True,
    timeless: DataFrame | None = None,
    hot: HotKeys | None = None,
    long: HotKeys | None = None,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Add ``columns`` from the ``build_scd2_history`` version valid at the start of each event's date.

    ``history_key`` names the history's key column when the event references it in another role, such
    as manager. With ``clamp``, an event that predates the history gets the first version. A null date,
    a null or unknown key, or a gap in the history yields nulls; every event is returned exactly once.
    See ``interval_lookup`` for the last four arguments.
    """
    spans = to_day_spans(history, [col(history_key or key).alias(key), *columns], clamp)
    return interval_lookup(
        events,
        spans,
        key,
        date_col,
        timeless=timeless,
        hot=hot,
        long=long,
        row_id=row_id,
    )
