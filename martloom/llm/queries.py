"""Queries that run each operator on a full table in ``data_dir`` and return counts and digests for cheap comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from martloom.llm import bpe
from martloom.llm.chunk_dedup import remove_repeated_passages
from martloom.llm.embedding_dedup import CosineSearch, find_near_duplicate_vectors
from martloom.llm.minhash import MinHash, find_near_duplicate_groups
from martloom.llm.packing import pack
from martloom.llm.secret_scan import find_secrets
from martloom.llm.suffix_dedup import remove_repeated_bytes
from martloom.llm.token_files import read_token_files, write_token_files
from martloom.llm.tokenizer import resolve_tokenizer_path
from martloom.llm.toxicity import classify_toxicity
from martloom.sources.scratch import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 1
SEQUENCE_END_ID = 2
TOXICITY_THRESHOLD = 0.7

_PLAIN_SECRET_KINDS = ("assign", "access", "hex")


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _bytes_removed() -> Column:
    return aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _array_size(column: Column | str) -> Column:
    return size(column).cast("long")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches and near-duplicate group within its label, at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings"), CosineSearch(similarity=0.98)
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files, read them back, and return each document's offset, token count and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        _read_table(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(TOKENIZER),
        FILE_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens and return each piece's position and token id checksum."""
    pieces = pack(
        _read_table(spark, data_dir), resolve_tokenizer_path(TOKENIZER), SEQUENCE_END_ID
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    tokenizer = resolve_tokenizer_path(TOKENIZER)
    return bpe.decode(
        bpe.encode(_read_table(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        expr("octet_length(ids) div 4 as n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, along with the removed byte spans."""
    return remove_repeated_passages(
        _read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        _bytes_removed().alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        "removed",
        "text",
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at Jaccard similarity >= 0.8 on four-word shingles."""
    return find_near_duplicate_groups(
        _read_table(spark, data_dir), MinHash(shingle_words=4, similarity=0.8)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the labels of the ``held_out`` third.

    ``predicted`` uses a global threshold, while ``rejected`` uses a per-language threshold.
    """
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = _read_table(spark, data_dir)
    labels = _read_table(spark, data_dir, "labels").where(~is_held_out)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return classify_toxicity(
        docs.select("doc_id", "text", "lang"), labels, TOXICITY_THRESHOLD
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning per-document counts and a digest of the rest."""
    return remove_repeated_bytes(
        _read_table(spark, data_dir).select("doc_id", "text"), length=50
    ).select(
        "doc_id",
        (octet_length("kept_bytes") + _bytes_removed()).alias("n_bytes"),
        _bytes_removed().alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest for ``_PLAIN_SECRET_KINDS``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(_read_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in _PLAIN_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*_PLAIN_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )
