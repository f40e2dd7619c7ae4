"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc_nulls_first, row_number, xxhash64


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
    in_key_order: bool = False,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in each map task before the shuffle, so even a hot key shuffles at most
    ``n`` rows per task. Null is treated as a regular key.

    Keys are sorted by hash, which is about a third faster than comparing IDs with a common prefix.
    Set ``in_key_order`` when a downstream window or join on the keys can reuse the sort.
    """
    partition_cols = keys if in_key_order else [xxhash64(*keys), *keys]
    ranked = df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
    )
    return ranked.where(f"`{rank_col}` <= {n}")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    in_key_order: bool = False,
) -> DataFrame:
    """Return the latest row per key by the ``order_by`` columns, treating null as the greatest value."""
    latest_first = [desc_nulls_first(name) for name in order_by]
    return top_per_key(df, keys, latest_first, 1, "_rank", in_key_order).drop("_rank")
