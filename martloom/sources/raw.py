"""Schema-enforced reads of raw tables, and appends that assign identity values and load timestamps.

A raw table is the union of the files in the input folder and the rows that loads have appended to the store.
Batch refreshes and streaming jobs both use this definition.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    localtimestamp,
    raise_error,
    when,
)
from pyspark.sql.types import StructField, StructType

from martloom.functions.dates import timestamp_ntz_literal
from martloom.functions.delimited import MAX_LENGTH
from martloom.operators.numbering import with_position
from martloom.session import run_concurrently
from martloom.sources.footers import validate_file_schemas
from martloom.sources.schemas import SCHEMAS
from martloom.sources.store import Version

_IS_IMPORTED = "is_imported"

_RESERVED_SOURCE_IDS = 2**48
"""If a source supplies its own IDs, generated IDs start above this value to avoid colliding with its future rows."""


def table_file_name(table: str) -> str:
    """Return the name of a table's Parquet file or directory within the input folder."""
    return f"{table}.parquet"


def read_raw(
    spark: SparkSession, folder: str, table: str, verify: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Spark reads a missing Parquet column as nulls, so jobs that publish results set ``verify`` to
    validate the schema of every file first, at the cost of reading the footers.
    """
    df = spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table_file_name(table)}")
    if verify:
        validate_file_schemas(spark, table, df.inputFiles())
    # Spark puts partition columns last, so restore the declared column order.
    return df if df.columns == SCHEMAS[table].names else df.select(SCHEMAS[table].names)


def exclude_imported_rows(table: str, stored_df: DataFrame) -> DataFrame:
    """Return the rows of a stored raw table that were not imported from the input files."""
    loaded_df = (
        stored_df.where(isnull(_IS_IMPORTED))
        if _IS_IMPORTED in stored_df.columns
        else stored_df
    )
    return loaded_df.select(SCHEMAS[table].names)


def raw_table(version: Version, folder: str | None, table: str) -> DataFrame:
    """Union the input files with the loaded rows. Without an input ``folder``, read all rows from the store."""
    if folder is None:
        return version.read(table).select(SCHEMAS[table].names)
    input_df = read_raw(version.store.spark, folder, table, verify=True)
    return (
        input_df.union(exclude_imported_rows(table, version.read(table)))
        if table in version
        else input_df
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast rows to a declared schema; missing columns become null and undeclared ones go last.

    The job fails if a value cannot be cast or exceeds its column's maximum length.
    """
    input_types = dict(rows.dtypes)

    def conform_column(column: StructField) -> Column | str:
        if (
            input_types.get(column.name) == column.dataType.simpleString()
            and MAX_LENGTH not in column.metadata
        ):
            return column.name
        value = col(column.name) if column.name in input_types else lit(None)
        cast_value = value.try_cast(column.dataType)
        is_valid = (
            length(cast_value) <= column.metadata[MAX_LENGTH]
            if MAX_LENGTH in column.metadata
            else cast_value.isNotNull()
        )
        error = raise_error(f"A value does not fit {column.name}")
        return (
            when(value.isNull() | is_valid, cast_value)
            .otherwise(error)
            .alias(column.name, metadata=column.metadata)
        )

    return rows.select(
        *map(conform_column, schema),
        *[name for name in input_types if name not in schema.names],
    )


def date_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate one ``full_date`` row per day in the inclusive date range, in ascending order."""
    offsets_df = spark.range(max((end_date - start_date).days + 1, 0))
    return offsets_df.selectExpr(
        f"date_add(date '{start_date.isoformat()}', int(id)) as full_date"
    )


def _advance_identity_watermark(
    version: Version, table: str, *used_ids: int | None
) -> int:
    """Update and return the table's ``raw_sk`` high-water mark. Tracking it avoids a scan on every append."""
    watermark_key = f"last identity {table}"
    version.notes[watermark_key] = max(
        [version.notes.get(watermark_key, 0), *filter(None, used_ids)]
    )
    return version.notes[watermark_key]


def reserve_identities(version: Version, folder: str, tables: Iterable[str]) -> None:
    """Reserve an ID range so that generated IDs stay above those in current and future input files."""
    for table in tables:
        max_id = (
            read_raw(version.store.spark, folder, table).agg(F.max("raw_sk")).first()[0]
        )
        _advance_identity_watermark(version, table, max_id, _RESERVED_SOURCE_IDS)


def append_identified(version: Version, table: str, rows: DataFrame) -> DataFrame:
    """Append raw rows that already have an ID and a load timestamp, and return them as stored."""
    observation = Observation()
    appended_df = version.append(
        table, rows.observe(observation, F.max("raw_sk").alias("greatest"))
    )
    _advance_identity_watermark(version, table, observation.get["greatest"])
    return appended_df.select(rows.columns)


def import_raw(version: Version, folder: str, tables: Iterable[str]) -> None:
    """Import the input tables that are missing from the store, so that it no longer needs the input folder."""
    spark = version.store.spark

    def import_table(table: str) -> None:
        append_identified(
            version,
            table,
            read_raw(spark, folder, table, True).withColumn(_IS_IMPORTED, lit(True)),
        )

    run_concurrently(
        spark, import_table, [table for table in tables if table not in version]
    )


def fill_missing_identities(
    rows: DataFrame, id_offset: int, position: str
) -> DataFrame:
    """Fill each null ``raw_sk`` with the row's unique ``position`` plus ``id_offset``; keep source-supplied IDs."""
    return rows.withColumn(
        "raw_sk", coalesce("raw_sk", col(position) + id_offset)
    ).drop(position)


def append_raw(
    version: Version,
    table: str,
    rows: DataFrame,
    load_ts: datetime | None = None,
    position: str | None = None,
) -> DataFrame:
    """Cast rows to the declared schema, append them to a stored raw table and return them as stored.

    A missing ``load_ts`` column is filled from the ``load_ts`` argument, which defaults to the current time.
    Generated IDs exceed every stored, reserved or source-supplied ID and increase in the order of
    ``rows``. ``position`` optionally names a column that already numbers the rows in that order.
    """
    has_source_ids = "raw_sk" in rows.columns
    if "load_ts" not in rows.columns:
        rows = rows.withColumn(
            "load_ts", timestamp_ntz_literal(load_ts) if load_ts else localtimestamp()
        )
    rows = conform_to_schema(rows, SCHEMAS[table])
    if has_source_ids:
        # Source IDs may use up most of the ID range, so only number the rows that lack an ID.
        _advance_identity_watermark(
            version, table, _RESERVED_SOURCE_IDS, rows.agg(F.max("raw_sk")).first()[0]
        )
        rows = rows.drop(position) if position else rows
        numbered_df = with_position(rows.where("raw_sk is null"), "_position")
        rows = numbered_df.unionByName(
            rows.where("raw_sk is not null"), allowMissingColumns=True
        )
    else:
        rows = (
            rows.withColumnRenamed(position, "_position")
            if position
            else with_position(rows, "_position")
        )
    return append_identified(
        version,
        table,
        fill_missing_identities(
            rows, _advance_identity_watermark(version, table), "_position"
        ),
    )
