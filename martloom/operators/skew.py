"""Detect hot keys, which have too many rows for one task, so that operators can split them.

Detection only affects how work is distributed. Every operator returns the same rows regardless of
which keys are marked as hot.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, pmod

HOT_KEY_ROWS_CONF = "spark.martloom.hotKeyRows"
"""Session config: the approximate row count at or above which a key is split across tasks."""

_DEFAULT_HOT_KEY_ROWS = 50_000
_HOT_KEY_SAMPLE_HITS = 25
_BYTES_PER_ROW = 100
_NUM_HASH_SLOTS = 2**20


def hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file sizes for a scan, or a very large value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold, so a join needs no shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def fits_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` is estimated to be smaller than one hot key, so skew detection can be skipped."""
    return estimate_size_bytes(df) < hot_key_threshold(df.sparkSession) * _BYTES_PER_ROW


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key column, and the number of salt buckets (``pieces``) for each.

    Values are hashed into a fixed number of slots, and each slot gets the bucket count of its hottest
    value. This covers any number of hot keys while keeping the slot table small enough to broadcast
    and free of personal identifiers. A regular key that collides with a hot slot is split as well.
    """

    pieces: Mapping[int, int] = field(default_factory=dict)
    key_type: str = "string"

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def with_piece_count(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add the number of salt buckets for each row's key, which is 1 for a regular key."""
        slots = df.sparkSession.createDataFrame(
            pa.table({"_slot": [*self.pieces], output_col: [*self.pieces.values()]})
        )
        join_condition = expr(
            f"_slot = pmod(xxhash64(try_cast(`{key}` as {self.key_type})), {_NUM_HASH_SLOTS})"
        )
        joined = df.join(broadcast(slots), join_condition, "left").drop("_slot")
        return joined.withColumn(output_col, expr(f"int(coalesce({output_col}, 1))"))

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        with_counts = self.with_piece_count(df, key, "_pieces")
        return with_counts.where("_pieces = 1").drop("_pieces"), with_counts.where(
            "_pieces > 1"
        ).drop("_pieces")


NO_HOT_KEYS = HotKeys()


def probe_keys(df: DataFrame, thresholds: Sequence[tuple[str, int]]) -> list[HotKeys]:
    """For each (column, row count) pair in ``thresholds``, estimate the values with at least that many rows.

    All pairs are evaluated in one scan of a small sample. Salt buckets are sized at a quarter of the threshold.
    """
    fraction = min(
        1.0, _HOT_KEY_SAMPLE_HITS / min(min_rows for _, min_rows in thresholds)
    )
    entries = [
        f"{index}, {fraction * min_rows}D, xxhash64(`{key}`)"
        for index, (key, min_rows) in enumerate(thresholds)
    ]
    sample = df.select(*dict(thresholds)).sample(fraction, seed=0)
    key_hashes = sample.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) as (number, needed, hash)"
    )
    num_buckets = expr(
        f"least({4 * target_parallelism(df.sparkSession)}, max(ceil(4 * count / needed)))"
    )
    hot_hashes = (
        key_hashes.groupBy("number", "needed", "hash").count().where("count >= needed")
    )
    bucket_counts = [{} for _ in thresholds]
    for index, slot, count in (
        hot_hashes.groupBy("number", pmod("hash", lit(_NUM_HASH_SLOTS)))
        .agg(num_buckets)
        .collect()
    ):
        bucket_counts[index][slot] = count
    return [
        HotKeys(counts, dict(df.dtypes)[key])
        for counts, (key, _) in zip(bucket_counts, thresholds, strict=True)
    ]


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Estimate the hot values of ``key``.

    This evaluates ``df``, so call it on a scan where possible and pass the result to downstream operators.
    """
    return (
        NO_HOT_KEYS
        if fits_one_task(df)
        else probe_keys(df, [(key, hot_key_threshold(df.sparkSession))])[0]
    )
