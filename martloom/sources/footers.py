"""Validate every file of a table against the declared schema, reading only the Parquet footers.

Files are checked individually because Parquet readers fill missing columns with nulls, and schema
merging also hides them.
"""

import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from martloom.operators.skew import target_parallelism
from martloom.session import add_library_to_worker_path
from martloom.sources.files import read_file_tail
from martloom.sources.schemas import SCHEMAS

_FILES_PER_TASK = 256
_MAX_THREADS = 16


class SchemaMismatch(ValueError):
    """Raised when a declared column of a raw table is missing or has the wrong type."""


def describe_schema_errors(
    declared: StructType, actual_types: Mapping[str, str]
) -> str:
    """Describe the declared columns missing or mistyped in ``actual_types``. Return an empty string if all match."""
    return "; ".join(
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in declared
        if actual_types.get(field.name) != field.dataType.simpleString()
    )


def _spark_type_name(arrow_type: pa.DataType) -> str:
    """Return the Spark type name for an Arrow type, or the Arrow name if Spark cannot read it as that type."""
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
        return str(arrow_type)
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except TypeError:
        return str(arrow_type)


def _collect_schema_errors(
    declared: StructType, read_schema: Callable[[str], pa.Schema], files: Sequence[str]
) -> list[str]:
    def describe_file_errors(file: str) -> str:
        partition_types = {
            field.name: field.dataType.simpleString()
            for field in declared
            if f"/{field.name}=" in file
        }
        file_types = {
            field.name: _spark_type_name(field.type) for field in read_schema(file)
        }
        errors = describe_schema_errors(declared, partition_types | file_types)
        return errors and f"{errors} (in {file})"

    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        return list(filter(None, pool.map(describe_file_errors, files)))


def _read_schema_with_hadoop(spark: SparkSession, file: str) -> pa.Schema:
    path = unquote(file)
    footer_length = int.from_bytes(read_file_tail(spark, path, 8)[:4], "little")
    return pq.read_schema(
        pa.BufferReader(b"PAR1" + read_file_tail(spark, path, footer_length + 8))
    )


def _read_schema_with_arrow(file: str) -> pa.Schema:
    filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file))
    return pq.read_schema(path, filesystem=filesystem)


def _is_arrow_accessible(file: str) -> bool:
    try:
        _read_schema_with_arrow(file)
    except (OSError, pa.ArrowException):
        return False
    return True


def _validate_file_batches(
    declared: StructType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors = _collect_schema_errors(
            declared, _read_schema_with_arrow, batch["file"].to_pylist()
        )
        yield pa.record_batch([pa.array(errors, pa.string())], ["fault"])


def validate_file_schemas(
    spark: SparkSession,
    table: str,
    files: Sequence[str],
    optional: Collection[str] = (),
) -> None:
    """Raise ``SchemaMismatch`` unless every file URI has the columns and types declared for ``table``.

    Validation is distributed across executors. It runs on the driver instead if a single task is
    enough, or if the storage is only accessible through the Hadoop client.
    """
    declared = StructType(
        [field for field in SCHEMAS[table] if field.name not in optional]
    )
    num_tasks = min(len(files) // _FILES_PER_TASK, target_parallelism(spark))
    if num_tasks > 1 and _is_arrow_accessible(files[0]):
        add_library_to_worker_path(spark)
        files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
            num_tasks
        )
        errors = [
            row.fault
            for row in files_df.mapInArrow(
                partial(_validate_file_batches, declared), "fault string"
            ).take(1)
        ]
    else:
        errors = _collect_schema_errors(
            declared, partial(_read_schema_with_hadoop, spark), files
        )
    if errors:
        raise SchemaMismatch(f"{table}: {errors[0]}")
