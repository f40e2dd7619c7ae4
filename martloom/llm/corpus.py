"""Shared DataFrame helpers for the operators that compare documents across a corpus."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from martloom.llm.tasks import unique_column_name
from martloom.operators.latest import top_per_key
from martloom.operators.skew import fits_broadcast

_BITMAP_WORDS = 2**20


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Deduplicate rows by id, keeping the one with the greatest ``content`` value.

    Rows with a null id are deduplicated by content. Only the id column is read and shuffled
    unless there are duplicate ids.
    """
    if df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    fallback_key_col = unique_column_name(df)
    row_hash = xxhash64(to_json(struct("*")))
    keyed_df = df.withColumn(
        fallback_key_col, when(isnull(key), sha2(to_json(array(content)), 256))
    )
    rank_col = unique_column_name(keyed_df)
    keyed_df = keyed_df.withColumn(rank_col, row_hash)
    return top_per_key(
        keyed_df, [key, fallback_key_col], [desc(content), asc(rank_col)], 1, rank_col
    ).drop(fallback_key_col, rank_col)


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed for each to hold about ``shard_bytes`` of text."""
    row_overhead = 64
    total_bytes = docs.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + row_overhead)
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / shard_bytes))


def join_doc_results(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``(doc_id, value)`` results to the documents. Return the joined rows and the value column's name.

    Documents that the prefilter rules out get a null value and are not shuffled.
    """
    value_col = unique_column_name(docs)
    results = results.toDF("doc_id", value_col)
    output_cols = [
        col("`" + column.replace("`", "``") + "`")
        for column in (*docs.columns, value_col)
    ]
    if fits_broadcast(results):
        return docs.join(results, "doc_id", "left").select(output_cols), value_col
    candidates_df, excluded_df = prefilter_by_ids(docs, results)
    joined_df = candidates_df.join(results, "doc_id", "left").select(output_cols)
    return joined_df.union(excluded_df.withColumn(value_col, lit(None))), value_col


def prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the documents into those whose ``doc_id`` may be in ``ids`` and those whose id is definitely not.

    The ids are hashed into a fixed-size bitmap (a single-hash Bloom filter) that is broadcast, so no document is shuffled.
    """
    bit = f"pmod(xxhash64(bigint(doc_id)), {64 * _BITMAP_WORDS})"
    word_index = expr(f"{bit} div 64")
    mask = expr(f"shiftleft(1L, int({bit} % 64))")
    bitmap_col = unique_column_name(docs)
    bitmap_df = (
        ids.groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .select(struct("*").alias(bitmap_col))
    )
    is_set = (col(bitmap_col)["word"] == word_index) & (
        col(bitmap_col)["bits"].bitwiseAND(mask) != 0
    )
    return docs.join(broadcast(bitmap_df), is_set, "semi"), docs.join(
        broadcast(bitmap_df), is_set, "anti"
    )


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents whose id is in ``ids``, and the rest. Only those that pass the prefilter are shuffled."""
    candidates_df, excluded_df = prefilter_by_ids(docs, ids)
    id_col = unique_column_name(docs)
    lookup_df = ids.select(col("doc_id").alias(id_col))
    matched_df, unmatched_df = (
        candidates_df.join(lookup_df, col("doc_id") == col(id_col), how)
        for how in ("semi", "anti")
    )
    return matched_df, excluded_df.union(unmatched_df)
