"""Read raw tables as streaming file sources."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, struct

from martloom.sources.files import Folder
from martloom.sources.footers import validate_file_schemas
from martloom.sources.raw import read_raw, table_file_name
from martloom.sources.schemas import SCHEMAS
from martloom.sources.scratch import new_scoped_scratch_path

MAX_FILE_AGE_DAYS = 36_500

ORIGIN_COLUMN = "_origin"
"""The struct column that records each feed row's source table and file."""


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int | None = None,
    max_file_age_days: int = MAX_FILE_AGE_DAYS,
) -> DataFrame:
    """Stream the Parquet files that arrive in a table's folder, with its declared schema plus ``ORIGIN_COLUMN``.

    Spark tracks file names from the last ``max_file_age_days`` days in memory, and ignores new files with
    an earlier modification time. Lower it only if files never arrive with old modification times.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, maxFileAge=f"{max_file_age_days}d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    origin = struct(lit(table).alias("table"), col("_metadata.file_path").alias("file"))
    return reader.parquet(f"{folder}/{table_file_name(table)}").withColumn(
        ORIGIN_COLUMN, origin
    )


def validate_batch_schema(batch_df: DataFrame) -> DataFrame:
    """Validate the schema of every source file in a micro-batch, and return the batch without ``ORIGIN_COLUMN``."""
    if ORIGIN_COLUMN in batch_df.columns:
        origins = batch_df.select(f"{ORIGIN_COLUMN}.*").distinct().collect()
        for table in {origin.table for origin in origins}:
            validate_file_schemas(
                batch_df.sparkSession,
                table,
                [origin.file for origin in origins if origin.table == table],
            )
    return batch_df.drop(ORIGIN_COLUMN)


def _count_data_files(spark: SparkSession, folder: str, table: str) -> int:
    input_folder = Folder(spark, folder)
    file_count, _ = input_folder.extent(table_file_name(table))
    return file_count - input_folder.exists(f"{table_file_name(table)}/_SUCCESS")


def backfill_feed(
    spark: SparkSession, data_dir: str, table: str, batches: int
) -> DataFrame:
    """Stream an entire existing table in approximately ``batches`` micro-batches.

    A file source cannot split a file across batches, so a table with too few files is first
    rewritten to a scratch folder in ``batches`` partitions.
    """
    df = read_raw(spark, data_dir, table, verify=True)
    folder = data_dir
    if _count_data_files(spark, folder, table) < batches:
        folder = new_scoped_scratch_path(spark, "backfill")
        sharded_df = df.withColumn(
            "share", pmod(monotonically_increasing_id(), lit(batches))
        )
        sharded_df.write.partitionBy("share").parquet(
            f"{folder}/{table_file_name(table)}"
        )
    return read_feed(
        spark,
        folder,
        table,
        math.ceil(_count_data_files(spark, folder, table) / batches),
    )
