"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve their input columns. From the second stage on, rows are deduplicated by id.
Rows with a null id or text pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, size, struct

from martloom.llm.chunk_dedup import remove_repeated_passages
from martloom.llm.minhash import drop_near_duplicates
from martloom.llm.packing import pack
from martloom.llm.queries import SEQUENCE_END_ID, TOKENIZER
from martloom.llm.secret_scan import redact_secrets
from martloom.llm.tokenizer import resolve_tokenizer_path
from martloom.llm.toxicity import classify_toxicity
from martloom.sources.scratch import materialize_to_parquet, releasing_scratch


def _pack_row_struct(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Pack each row, with its text blanked, into a struct so that operators cannot overwrite the original columns."""
    return docs.select(
        "doc_id",
        "text",
        *extra_columns,
        struct("*").withField("text", lit("")).alias("row"),
    )


def _unpack_row_struct(
    packed_df: DataFrame, is_edited_expr: str = "false"
) -> DataFrame:
    """Reverse ``_pack_row_struct`` using the current text, and recompute ``n_chars`` for edited rows."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in packed_df.schema["row"].dataType.names:
        row = row.withField(
            "n_chars", expr(f"if({is_edited_expr}, length(text), row.n_chars)")
        )
    return packed_df.select(row.alias("row")).select("row.*")


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. The model and thresholds are fit on ``labels``."""
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _unpack_row_struct(
        classify_toxicity(_pack_row_struct(docs, "lang"), labels_df).where(
            "not rejected"
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (five-word shingles, similarity >= 0.8), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence. Drop documents that become blank as a result."""
    deduped_df = remove_repeated_passages(_pack_row_struct(docs))
    return _unpack_row_struct(
        deduped_df.where((size("removed") == 0) | col("text").rlike(r"\S")),
        "size(removed) > 0",
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder. No documents are dropped."""
    return _unpack_row_struct(redact_secrets(_pack_row_struct(docs)), "n_secrets > 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment with its token ids, their checksum, and its sequence and step position."""
    return pack(docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to the shared scratch directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (_, last_stage) = STAGES
    with releasing_scratch(spark):
        for _, stage in cleaning_stages:
            with releasing_scratch(spark):
                docs = materialize_to_parquet(stage(spark, docs, sf_dir), keep=True)
        return materialize_to_parquet(last_stage(spark, docs, sf_dir), keep=True)
