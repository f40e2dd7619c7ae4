"""Ingest deliveries of typed rows into any raw table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from martloom.functions.delimited import MAX_LENGTH
from martloom.session import run_concurrently
from martloom.sources.footers import SchemaMismatch, describe_schema_errors
from martloom.sources.raw import append_identified, append_raw
from martloom.sources.schemas import SCHEMAS
from martloom.sources.scratch import releasing_scratch
from martloom.sources.store import Version

LOADED_DELIVERIES_TABLE = "loaded_deliveries"
"""Table that records the fingerprint of every loaded delivery."""


def rejected_table_name(table: str) -> str:
    """Return the name of the quarantine table that holds rejected rows for ``table`` and their ``reason``."""
    return f"{table}_rejected"


def _validate_schema(table: str, df: DataFrame) -> None:
    if table not in SCHEMAS:
        raise SchemaMismatch(f"There is no raw table {table!r}")
    expected_fields = [
        field
        for field in SCHEMAS[table]
        if field.name != "raw_sk" or field.name in df.columns
    ]
    if errors := describe_schema_errors(StructType(expected_fields), dict(df.dtypes)):
        raise SchemaMismatch(f"{table}: {errors}")


def _rejection_reason(table: str) -> Column:
    """Return an expression for a row's rejection reason, which is null for valid rows."""
    max_lengths = {
        field.name: field.metadata[MAX_LENGTH]
        for field in SCHEMAS[table]
        if MAX_LENGTH in field.metadata
    }
    reasons = [
        when(length(name) > limit, f"{name} is longer than {limit}")
        for name, limit in max_lengths.items()
    ]
    return coalesce(*reasons, lit(None).cast("string"))


def _load_table(
    version: Version, table: str, df: DataFrame, label: str | None
) -> str | None:
    """Load one table's rows and return their fingerprint, or None if that fingerprint was already loaded."""
    df = df.select(
        [name for name in df.columns if name in (*SCHEMAS[table].names, label)]
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(38, 0)")
    fingerprint, rejected_count, needs_surrogate_keys = df.agg(
        concat_ws(" ", lit(table), count("*"), F.sum(row_hash)),
        count(_rejection_reason(table)),
        count_if(isnull("raw_sk")) if "raw_sk" in df.columns else lit(1),
    ).first()
    matches_fingerprint = col("fingerprint") == fingerprint
    if (
        LOADED_DELIVERIES_TABLE in version
        and not version.read(LOADED_DELIVERIES_TABLE)
        .where(matches_fingerprint)
        .isEmpty()
    ):
        return None
    for target_table in (table, rejected_table_name(table)):
        if target_table in version and label in version.read(target_table).columns:
            df = df.join(version.read(target_table), label, "anti")
    if rejected_count:
        version.append(
            rejected_table_name(table),
            df.withColumn("reason", _rejection_reason(table)).where(
                "reason is not null"
            ),
        )
    append_fn = append_raw if needs_surrogate_keys else append_identified
    valid_df = df.where(_rejection_reason(table).isNull())
    append_fn(version, table, valid_df.orderBy(label) if label else valid_df)
    return fingerprint


def load_rows(
    version: Version, delivery: Mapping[str, DataFrame], label: str | None = None
) -> None:
    """Append each DataFrame in ``delivery`` to its raw table. All rows become visible atomically on publish.

    A missing or mistyped column in any table fails the whole load; only ``raw_sk`` is optional. Rows
    with a value over its column's maximum length are quarantined. The rest are stored unchanged,
    including duplicates, and are assigned a surrogate key if they have none. A table is skipped if
    exactly the same set of rows was loaded before.

    ``label`` names an extra column that identifies each row in the source system. It is stored with
    the row, determines the order of new surrogate keys, and is used to skip rows already received in
    another delivery.
    """
    spark = version.store.spark
    for table, df in delivery.items():
        _validate_schema(table, df)
    with releasing_scratch(spark):
        results = run_concurrently(
            spark,
            lambda table: _load_table(version, table, delivery[table], label),
            delivery,
        )
    if fingerprints := list(filter(None, results)):
        fingerprints_df = spark.range(0, 1, 1, 1).select(
            explode(lit(fingerprints)).alias("fingerprint")
        )
        version.append(LOADED_DELIVERIES_TABLE, fingerprints_df)
