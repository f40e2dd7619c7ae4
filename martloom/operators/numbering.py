"""Distributed row numbering from 1 to N, without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, monotonically_increasing_id

from martloom.sources.scratch import reliable_checkpoint

# monotonically_increasing_id() stores the row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_BITS = 33


def with_position(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a column with each row's 1-based position in a sorted DataFrame.

    Each partition numbers its own rows, offset by the row counts of the preceding partitions. The
    rows are checkpointed first, because a sort picks new partition boundaries each time it is recomputed.
    Only one count per partition is collected to the driver.
    """
    checkpointed = reliable_checkpoint(
        sorted_df.withColumn("_row", monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(_row, {_ROW_OFFSET_BITS}))"
    num_partitions = checkpointed.rdd.getNumPartitions()
    row_counts = (
        dict(checkpointed.groupBy(expr(partition_id_sql)).count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(num_partitions - 1)), initial=1
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return checkpointed.selectExpr(
        f"{offset_sql} + (_row & {2**_ROW_OFFSET_BITS - 1}L) as `{output_col}`", "*"
    ).drop("_row")


def with_surrogate_key(
    df: DataFrame, natural_key: Sequence[str], output_col: str
) -> DataFrame:
    """Add dense surrogate keys from 1 to N in ascending order of a unique natural key, nulls last.

    The keys are ranks, so inserting a smaller natural key renumbers every row after it.
    """
    return with_position(
        df.orderBy(*[asc_nulls_last(column) for column in natural_key]), output_col
    )
