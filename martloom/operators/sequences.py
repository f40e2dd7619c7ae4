"""Skew-tolerant window operations that compare each row with the adjacent rows of its key.

A window partitioned by key sends all rows of a key to one task. Regular keys use such a window.
The rows of hot keys are numbered with a distributed sort and split into equally sized slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead, lit

from martloom.operators.lookup import lookup_dimension, materialize_if_large
from martloom.operators.numbering import with_position
from martloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    hot_key_threshold,
    target_parallelism,
)


def is_first() -> Column:
    """Return a window expression for ``with_neighbours`` that is true for a key's first row."""
    return lag(lit(False), 1, True)


def is_last() -> Column:
    """Return a window expression for ``with_neighbours`` that is true for a key's last row."""
    return lead(lit(False), 1, True)


@dataclass(frozen=True)
class KeySequences:
    """Window operations over each key's totally ordered rows, for keys that fit in one task."""

    key: str
    order_by: Sequence[Column]

    def with_neighbours(
        self, df: DataFrame, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Add columns from ``lag`` and ``lead`` expressions with an offset of one row."""
        window = Window.partitionBy(self.key).orderBy(*self.order_by)
        return df.withColumns(
            {name: column.over(window) for name, column in columns.items()}
        )

    def with_minimum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the minimum of ``value`` per key."""
        return df.withColumn(
            output_col, F.min(value).over(Window.partitionBy(self.key))
        )


@dataclass(frozen=True)
class SkewedKeySequences(KeySequences):
    """The ``KeySequences`` operations for ``hot`` keys, each of which spans multiple tasks."""

    hot: HotKeys

    def with_neighbours(
        self, df: DataFrame, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Evaluate ``lag`` and ``lead`` per slice, replicating boundary rows to the adjacent slice."""
        slice_size = max(2, hot_key_threshold(df.sparkSession) // 10)
        numbered = with_position(df.orderBy(self.key, *self.order_by), "_position")
        slice_ids = expr(
            f"explode(sequence((_position - 1) div {slice_size}, (_position + 1) div {slice_size}))"
        )
        window = Window.partitionBy("_slice", self.key).orderBy("_position")
        return (
            numbered.withColumn("_slice", slice_ids)
            .repartition(target_parallelism(df.sparkSession), "_slice")
            .withColumns(
                {name: column.over(window) for name, column in columns.items()}
            )
            .where(f"_slice = _position div {slice_size}")
            .drop("_slice", "_position")
        )

    def with_minimum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        min_per_key = df.groupBy(self.key).agg(F.min(value).alias(output_col))
        return lookup_dimension(
            df,
            materialize_if_large(min_per_key),
            self.key,
            match_null=True,
            hot=self.hot,
        )


def apply_to_sequences(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    transform: Callable[[DataFrame, KeySequences], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply ``transform`` to regular keys and hot keys separately, and union the results.

    Rows with regular keys are shuffled once; every window and aggregation in ``transform`` that includes
    the key reuses that partitioning. Hot keys are detected from ``df`` unless ``hot`` is given.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return transform(df.repartition(key), KeySequences(key, order_by))
    regular_df, hot_df = hot.split(df, key)
    regular_result = transform(regular_df.repartition(key), KeySequences(key, order_by))
    return regular_result.unionByName(
        transform(hot_df, SkewedKeySequences(key, order_by, hot))
    )
