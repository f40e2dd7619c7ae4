"""Skew-aware many-to-one joins from fact tables to dimension tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, pmod, xxhash64

from martloom.operators.skew import HotKeys, find_hot_keys, fits_broadcast
from martloom.sources.scratch import materialize_to_parquet


def lookup_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    where: Sequence[Column] = (),
    match_null: bool = False,
    hot: HotKeys | None = None,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Left join ``facts`` to ``dimension`` on ``key``, adding the dimension's non-key columns.

    ``where`` holds additional join conditions. A null key matches nothing unless ``match_null`` is set.

    Spark broadcasts a dimension that is under the session's threshold. Otherwise hot keys, including
    null, are salted: their facts are bucketed by a hash of ``row_id`` (by default the whole row) and
    their dimension rows are replicated to each bucket. Hot keys are detected from ``facts`` unless
    ``hot`` is given.
    """
    dimension = dimension.withColumnRenamed(key, "_key")
    conditions = [expr(f"`{key}` {'<=>' if match_null else '='} _key"), *where]
    if (hot is None or hot) and not fits_broadcast(dimension):
        hot = hot or find_hot_keys(facts, key)
        if hot:
            # A hash-based salt is deterministic, so a row stays in the same bucket when a task is retried.
            salt = pmod(xxhash64(*(row_id or facts.columns)), "_piece").cast("int")
            facts = hot.with_piece_count(facts, key, "_piece").withColumn(
                "_piece", salt
            )
            dimension = hot.with_piece_count(dimension, "_key", "_copy")
            dimension = dimension.withColumn(
                "_copy", expr("explode(sequence(0, _copy - 1))")
            )
            conditions.append(expr("_piece = _copy"))
    return facts.join(dimension, conditions, "left").drop("_key", "_piece", "_copy")


def materialize_if_large(dimension: DataFrame) -> DataFrame:
    """Materialize a dimension estimated to be too large to broadcast, so the planner uses its actual size.

    Spark estimates the size of a filtered or aggregated table from its input, however few rows remain.
    """
    return dimension if fits_broadcast(dimension) else materialize_to_parquet(dimension)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two tables that are each unique on ``keys``, using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [expr(f"`{key}` <=> `{alias}`") for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Null-safe semi join ``df`` to the single-column table ``keys``. A small key set avoids shuffling ``df``."""
    (key,) = keys.columns
    distinct_keys = materialize_if_large(keys.distinct()).withColumn(
        "_is_wanted", lit(True)
    )
    return (
        lookup_dimension(df, distinct_keys, key, match_null=True)
        .where("_is_wanted")
        .drop("_is_wanted")
    )
