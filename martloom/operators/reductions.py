"""Strategies for reducing an append-only feed to a staging table: latest row per key, or SCD2 history.

``build`` creates the table from all raw rows, and ``merge_into`` merges new raw rows into an existing
table. The result is independent of how the rows are batched, ordered or duplicated, so batch
refreshes, merges and streams can share one definition. ``prepare`` cleans or filters raw input row
by row and must not modify the leading key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from martloom.operators.history import CloseOn, build_scd2_history
from martloom.operators.latest import latest_per_key
from martloom.operators.skew import HotKeys, find_hot_keys

LOAD_ORDER = ("load_ts", "raw_sk")


def _identity(raw: DataFrame) -> DataFrame:
    return raw


@dataclass(frozen=True)
class LatestPerKey:
    """Deduplicates to the latest row per key, according to ``order_by``."""

    keys: tuple[str, ...]
    order_by: tuple[str, ...] = LOAD_ORDER
    prepare: Callable[[DataFrame], DataFrame] = _identity
    clustered: bool = False
    """Whether to partition the table by its leading key, which avoids a shuffle in downstream windows."""

    @property
    def key(self) -> str:
        """The leading key."""
        return self.keys[0]

    def build(
        self, raw: DataFrame, hot: HotKeys | None = None, in_ranges: bool = False
    ) -> DataFrame:
        """Build the table. If clustered, ``in_ranges`` range-partitions it (nulls last) so sorting needs no shuffle."""
        df = self.prepare(raw)
        if not self.clustered:
            return latest_per_key(df, self.keys, self.order_by)
        if hot := find_hot_keys(raw, self.key) if hot is None else hot:
            regular_df, hot_df = hot.split(df, self.key)
            df = regular_df.union(latest_per_key(hot_df, self.keys, self.order_by))
        df = (
            df.repartitionByRange(asc_nulls_last(self.key))
            if in_ranges
            else df.repartition(self.key)
        )
        return latest_per_key(df, self.keys, self.order_by, in_key_order=True)


@dataclass(frozen=True)
class Scd2History:
    """Builds an SCD2 history in which resends are retained and flagged."""

    key: str
    prepare: Callable[[DataFrame], DataFrame]
    close_on: CloseOn = CloseOn.NEXT_RECORD
    clustered: ClassVar[bool] = True

    def build(self, raw: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        return build_scd2_history(
            raw,
            self.key,
            self.close_on,
            prepare=self.prepare,
            keep_resends=True,
            hot=hot,
        )

    def revise(self, history: DataFrame, raw: DataFrame) -> DataFrame:
        """Rebuild ``history`` from its existing records plus ``raw``, which may include late-arriving records."""
        records = self.prepare(raw)
        return build_scd2_history(
            history.select(records.columns).union(records),
            self.key,
            self.close_on,
            keep_resends=True,
        )


Reduction = LatestPerKey | Scd2History
