"""Helpers for running NumPy code on Arrow batches inside Spark tasks, with bounded memory and disk usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martloom.session import setting, add_library_to_worker_path
from martloom.sources.scratch import releasing_scratch

Columns = Sequence[Any]
"""Task output: one Arrow array, NumPy array or list per column of the output schema."""

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless a size is configured, since NumPy temporaries take many times the batch size."""
    add_library_to_worker_path(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` once per partition to an iterator over its batches."""
    _configure_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, schema) for columns in func(batches)
        ),
        ddl,
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each batch."""
    return map_partitions(df, lambda batches: map(func, batches), ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must choose keys that bound the group size."""
    _configure_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def apply_to_group(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        return pa.Table.from_batches([_to_record_batch(func(batch), schema)])

    return df.groupBy(*keys).applyInArrow(apply_to_group, ddl)


def with_batch_columns(
    df: DataFrame, func: Callable[..., Columns], ddl: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns that ``func`` computes from the ``inputs`` arrays, replacing any with the same names."""
    _configure_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_to_arrays(*arrays: pa.Array) -> pa.Array:
        return _to_record_batch(func(*arrays), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and evaluate it twice.
    udf_expr = arrow_udf(apply_to_arrays, spark_schema).asNondeterministic()(*inputs)
    temp_col = unique_column_name(df)
    return (
        df.withColumn(temp_col, udf_expr)
        .withColumns({name: col(temp_col)[name] for name in spark_schema.names})
        .drop(temp_col)
    )


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    name = "_work"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def in_phases(spark: SparkSession) -> Iterator[None]:
    """Limit the disk usage of a job that materializes tables between phases to that of its largest phase.

    A phase's shuffle files are deleted as soon as its table is written. The tables are deleted on exit.
    """
    with (
        releasing_scratch(spark),
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        yield
