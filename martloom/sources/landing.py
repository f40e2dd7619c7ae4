"""Parse delivered text lines into typed raw tables and quarantine invalid lines."""

from collections.abc import Collection
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField

from martloom.functions.delimited import (
    parse_field,
    is_valid_field,
    is_free_text,
    split_record,
)
from martloom.operators.numbering import with_position
from martloom.operators.skew import fits_broadcast
from martloom.session import run_concurrently
from martloom.sources.raw import append_raw, import_raw, read_raw, reserve_identities
from martloom.sources.schemas import SCHEMAS
from martloom.sources.scratch import releasing_scratch
from martloom.sources.store import Version

# Maps each table that accepts deliveries to the first column in its lines.
TARGET_ID_COLUMNS = {
    "employees_raw": "raw_sk",
    "budget_items_raw": "raw_row_id",
    "currency_rates_raw": "raw_row_id",
}

LANDING_LINES_TABLE = "landing_lines"

QUARANTINE_TABLE = "quarantine"
"""Table of rejected lines, with their original text and rejection reason."""

PROCESSED_LINES_TABLE = "handled_lines"
"""Table with one row for every processed line, whether loaded or rejected."""


def delivered_columns(table: str) -> list[StructField]:
    """Return the columns in a delivered line, in order. The load timestamp is never included."""
    schema = SCHEMAS[table]
    return schema.fields[
        schema.names.index(TARGET_ID_COLUMNS[table]) : schema.names.index("load_ts")
    ]


def _first_invalid_column(fields: Column, table: str) -> Column:
    columns = [
        (index, column)
        for index, column in enumerate(delivered_columns(table))
        if not is_free_text(column)
    ]
    return coalesce(
        *[
            when(~is_valid_field(fields[index], column), column.name)
            for index, column in columns
        ]
    )


def validate_lines(
    lines: DataFrame, targets: Collection[str] = tuple(TARGET_ID_COLUMNS)
) -> DataFrame:
    """Split each line into ``fields`` and set ``reason`` and ``bad_column`` for invalid lines.

    The reason is UNKNOWN_TARGET, MALFORMED (not a single record with the expected field count) or
    BAD_VALUE, in which case ``bad_column`` names the first column with an invalid value.
    """
    target_table = col("target_table")
    expected_field_count = coalesce(
        *[
            when(target_table == table, len(delivered_columns(table)))
            for table in targets
        ]
    )

    def with_bad_column(fields: Column) -> Column:
        first_invalid = coalesce(
            *[
                when(target_table == table, _first_invalid_column(fields, table))
                for table in targets
            ]
        )
        bad_column = when(array_size(fields) == expected_field_count, first_invalid)
        return struct(fields.alias("fields"), bad_column.alias("bad_column"))

    reason = (
        when(expected_field_count.isNull(), "UNKNOWN_TARGET")
        .when(~array_size("fields").eqNullSafe(expected_field_count), "MALFORMED")
        .when(isnotnull("bad_column"), "BAD_VALUE")
    )
    # Bind the fields to a lambda variable so each line is split once. With plain columns, filter pushdown
    # would inline the split into every check, and the generated method would be too large for the JVM to compile.
    validation_result = inline(
        transform(array(split_record(col("line_text"))), with_bad_column)
    )
    return lines.select("*", validation_result).withColumn("reason", reason)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, in the quarantine table's schema."""
    return validated_df.where("reason is not null").select(
        *SCHEMAS[LANDING_LINES_TABLE].names, "reason", "bad_column"
    )


def get_accepted_rows(
    validated_df: DataFrame, table: str, *passthrough_columns: str
) -> DataFrame:
    """Parse the valid lines for ``table`` into typed rows, using ``received_at`` as the load timestamp."""
    fields = col("fields")
    parsed_columns = [
        parse_field(fields[index], column).alias(column.name)
        for index, column in enumerate(delivered_columns(table))
    ]
    accepted_df = validated_df.where(isnull("reason") & (col("target_table") == table))
    return accepted_df.select(
        *parsed_columns,
        col("received_at").alias("load_ts"),
        "line_id",
        *passthrough_columns
    )


def _get_unprocessed_lines(version: Version, lines: DataFrame) -> DataFrame:
    """Deduplicate lines by ``line_id`` and exclude those processed by an earlier load."""
    deduplicated_df = lines.dropDuplicates(["line_id"])
    if PROCESSED_LINES_TABLE not in version:
        return deduplicated_df
    processed_df = version.read(PROCESSED_LINES_TABLE).select("line_id")
    if not fits_broadcast(processed_df):
        # Files are sorted by line_id, so a range filter lets Parquet skip most of the historical data.
        min_line_id, max_line_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
        processed_df = processed_df.where(
            col("line_id").between(min_line_id, max_line_id)
        )
    return deduplicated_df.join(processed_df, "line_id", "left_anti")


def _validate_and_checkpoint(
    version: Version, lines: DataFrame, targets: Collection[str]
) -> DataFrame:
    """Validate unprocessed lines, add their position in ``line_id`` order and eagerly checkpoint the result."""
    return with_position(
        validate_lines(
            _get_unprocessed_lines(version, lines).orderBy("line_id"), targets
        ),
        "_position",
    )


def _write_lines(
    version: Version, validated_df: DataFrame, targets: Collection[str]
) -> None:
    def write_table(table: str) -> None:
        if table == QUARANTINE_TABLE:
            version.append(table, get_rejected_lines(validated_df))
        elif table == PROCESSED_LINES_TABLE:
            version.append(
                table,
                validated_df.select("line_id", "target_table", "file_name", "reason"),
            )
        else:
            append_raw(
                version,
                table,
                get_accepted_rows(validated_df, table, "_position"),
                position="_position",
            )

    run_concurrently(
        validated_df.sparkSession,
        write_table,
        [*targets, QUARANTINE_TABLE, PROCESSED_LINES_TABLE],
    )


def load_lines(
    version: Version,
    lines: DataFrame,
    targets: Collection[str] = tuple(TARGET_ID_COLUMNS),
) -> None:
    """Append valid lines to their raw tables and invalid lines to the quarantine table.

    Appended rows keep their ``line_id``, and new surrogate keys are assigned in ``line_id`` order.
    The load is idempotent: the processed-lines table is published together with the rows, so an
    interrupted or repeated load never appends a line twice.
    """
    _write_lines(version, _validate_and_checkpoint(version, lines, targets), targets)


def load_deliveries(
    version: Version, input_dir: str, targets: Collection[str], copy_input: bool = False
) -> None:
    """Load the lines for ``targets`` from ``input_dir``. With ``copy_input``, also copy the input tables to the store."""
    spark = version.store.spark
    lines = read_raw(spark, input_dir, LANDING_LINES_TABLE, verify=True).where(
        col("target_table").isin(*targets)
    )
    prepare_targets = partial(
        import_raw if copy_input else reserve_identities, version, input_dir, targets
    )
    with releasing_scratch(spark):
        validated_df, _ = run_concurrently(
            spark,
            call,
            [
                partial(_validate_and_checkpoint, version, lines, targets),
                prepare_targets,
            ],
        )
        _write_lines(version, validated_df, targets)


def count_lines_by_file(processed_df: DataFrame) -> DataFrame:
    """Count loaded and rejected lines per target table and delivered file."""
    return processed_df.groupBy("target_table", "file_name").agg(
        count_if(isnull("reason")).alias("loaded_lines"),
        count("reason").alias("rejected_lines"),
    )
