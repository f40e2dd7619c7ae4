"""Fixed-effects estimation: fit one effect per level of several categorical factors.

Rows are first aggregated into cells, one per combination of levels, so the size of the fit is
independent of the row count. Null is treated as a regular level.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    xxhash64,
)

from martloom.operators.lookup import lookup_dimension
from martloom.operators.numbering import with_position
from martloom.sources.scratch import materialize_to_parquet

# The dense normal-equation matrix for this many levels takes 800 MB.
_MAX_EQUATIONS = 10_000


def _level_key(factor: str) -> Column:
    """Return a key for a cell's level that is unique across all factors."""
    return concat_ws("=", lit(factor), col(factor).cast("string"))


def _build_normal_equations(cells: DataFrame) -> pa.Table:
    """Return the group-demeaned normal equations as sparse ``row``, ``column`` and ``value`` entries.

    Entries with a null ``column`` form the right-hand side. Each cell adds its cross products, and
    each group subtracts the cross products of its mean.
    """
    by_level = cells.selectExpr(
        "_group", "_rows", "_sum", "_levels", "explode(_levels) as level"
    )
    terms = by_level.selectExpr(
        "level as row",
        "explode(array_append(_levels, null)) as column",
        "_rows",
        "_sum",
    )
    terms = terms.selectExpr(
        "row", "column", "if(column is null, _sum, _rows) as value"
    )
    counts = by_level.groupBy("_group", "level").agg(
        F.sum("_rows").cast("double").alias("amount")
    )
    groups = counts.groupBy("_group").agg(
        collect_list(struct("level", "amount")).alias("shares")
    )
    groups = groups.join(
        cells.groupBy("_group").agg(
            F.sum("_rows").alias("n"), F.sum("_sum").alias("total")
        ),
        "_group",
    )
    column_terms_sql = (
        "inline(array_append(shares, struct(string(null) as level, total as amount)))"
    )
    mean_terms = (
        groups.selectExpr("*", "inline(shares) as (row, weight)")
        .selectExpr("row", "weight", "n", column_terms_sql)
        .selectExpr("row", "level as column", "-weight * amount / n as value")
    )
    return (
        terms.union(mean_terms)
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )


def _solve_level_effects(cells: DataFrame) -> DataFrame:
    """Return one least-squares solution, as ``_level`` and ``_effect``, for the levels in ``_levels``."""
    counts = (
        cells.selectExpr("explode(_levels) as level", "_rows")
        .groupBy("level")
        .agg(F.sum("_rows").alias("n"))
    )
    counts = counts.toArrow().sort_by("level")
    entries = _build_normal_equations(cells)
    levels = counts["level"].combine_chunks()
    row_idx, col_idx = (
        pc.index_in(entries[axis], levels).fill_null(-1).to_numpy()
        for axis in ("row", "column")
    )
    system = np.zeros((len(levels), len(levels) + 1))
    system[row_idx, col_idx] = entries["value"].to_numpy()
    # Scale by row count so that a level with one row keeps its precision next to one with billions. This also
    # bounds the eigenvalues by the number of factors, so a fixed tolerance separates them from rounding error.
    scale = 1 / np.sqrt(counts["n"].to_numpy())
    eigvals, eigvecs = np.linalg.eigh(system[:, :-1] * scale * scale[:, None])
    inv_eigvals = np.divide(
        1, eigvals, out=np.zeros_like(eigvals), where=eigvals > 1e-13
    )
    effects = scale * (eigvecs @ (inv_eigvals * (eigvecs.T @ (system[:, -1] * scale))))
    return cells.sparkSession.createDataFrame(
        pa.table({"_level": levels, "_effect": effects})
    )


def with_least_squares_fit(
    df: DataFrame,
    factors: Sequence[str],
    target: Column,
    output_col: str,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Add the least-squares fit of a finite ``target``, modeled as a sum of one effect per factor.

    The highest-cardinality factor is absorbed by group demeaning and may have any number of levels.
    Spark aggregates the normal equations of the remaining factors, and only those are solved on the
    driver; more than 10,000 levels among them raises ``ValueError``. The fitted values are exact,
    and unique even when the effects are not. ``df`` is read twice.
    """
    cells = materialize_to_parquet(
        df.groupBy(*factors).agg(count("*").alias("_rows"), F.sum(target).alias("_sum"))
    )
    level_counts = cells.agg(
        *[count_distinct(_level_key(factor)).alias(factor) for factor in factors]
    ).first()
    *other_factors, absorbed_factor = sorted(factors, key=level_counts.__getitem__)
    if sum(level_counts[factor] for factor in other_factors) > _MAX_EQUATIONS:
        raise ValueError(
            f"{' and '.join(other_factors)} have more than {_MAX_EQUATIONS} levels"
        )
    levels = array(*map(_level_key, other_factors)).cast("array<string>")
    cells = cells.withColumns(
        {"_group": _level_key(absorbed_factor), "_levels": levels, output_col: lit(0.0)}
    )
    effects = broadcast(_solve_level_effects(cells))
    for factor in other_factors:
        cells = cells.withColumn("_level", _level_key(factor)).join(effects, "_level")
        cells = cells.withColumn(output_col, col(output_col) + col("_effect")).drop(
            "_level", "_effect"
        )
    means = cells.groupBy("_group").agg(
        expr(f"sum(_sum - _rows * `{output_col}`) / sum(_rows) as _mean")
    )
    cell_key = struct(*factors).alias("_cell")
    fitted = lookup_dimension(cells, means, "_group", row_id=factors).select(
        cell_key, (col(output_col) + col("_mean")).alias(output_col)
    )
    return lookup_dimension(
        df.select("*", cell_key), materialize_to_parquet(fitted), "_cell", row_id=row_id
    ).drop("_cell")


def median_ratios(df: DataFrame, factor: str, ratio: Column) -> DataFrame:
    """Return the row count (``support``) and exact ``median`` of the non-null ``ratio`` values per level.

    Rows are numbered with a distributed sort, so neither a large level nor a heavily repeated
    value has to fit in a single task.
    """
    ratios = df.where(ratio.isNotNull()).select(
        factor, ratio.alias("_ratio"), xxhash64("*").alias("_tie")
    )
    numbered = with_position(
        ratios.orderBy(factor, "_ratio", "_tie").drop("_tie"), "_position"
    )
    level_stats = numbered.groupBy(factor).agg(
        F.min("_position").alias("_first"), count("*").alias("support")
    )
    positions_sql = "explode(array(_first + (support - 1) div 2, _first + support div 2)) as _position"
    median_rows = numbered.join(
        materialize_to_parquet(level_stats.selectExpr("support", positions_sql)),
        "_position",
    )
    return median_rows.groupBy(factor, "support").agg(avg("_ratio").alias("median"))
