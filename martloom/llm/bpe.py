"""Byte-pair encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is recursively bisected into short leaves, regardless of token boundaries. Spark distributes
the leaves across the cluster. Adjacent halves are then merged bottom-up: the text around each boundary
is re-encoded in a window that doubles until its token ids match those on both sides.
"""

import unicodedata
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sha2

from martloom.llm.corpus import select_unique_texts
from martloom.llm.ragged import Ragged, concat_ranges
from martloom.llm.tasks import Columns, map_batches, map_groups, with_batch_columns
from martloom.llm.tokenizer import ID, Codec, load_codec
from martloom.operators.skew import target_parallelism

_ENCODED_SCHEMA = "doc_id long, ids binary"
_INITIAL_WINDOW_CHARS = 128
_MIN_MATCHING_TOKENS = 8


class EncodedText(NamedTuple):
    """A text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:length] != right[:length], True)))


def _count_base_characters(text: str) -> int:
    """Count non-combining characters. Normalization can reorder any number of combining marks, so they give no margin."""
    return sum(not unicodedata.category(char).startswith("M") for char in text)


def concatenated(codec: Codec, left: EncodedText, right: EncodedText) -> EncodedText:
    """Concatenate two encoded texts, re-encoding only a window around the boundary.

    A side has converged once a run of tokens is identical in the side's own ids, in its half of the
    window and in the full window, or once the window covers the entire side. The run is longer than
    any added token, so effects of the boundary or the window's edge cannot propagate across it.
    """
    margin = _MIN_MATCHING_TOKENS + max(
        (len(token.encode()) for token in codec.added_tokens), default=0
    )

    def has_converged(
        side_text: str,
        half_text: str,
        side_ids: np.ndarray,
        half_ids: np.ndarray,
        num_unchanged: int,
    ) -> bool:
        """Check one side. Both id arrays end at the boundary; merging preserves the first ``num_unchanged`` of ``half_ids``."""
        if len(half_text) == len(side_text):
            return True
        if min(num_unchanged, _count_base_characters(half_text)) < margin:
            return False
        expected_suffix = half_ids[num_unchanged - margin :]
        return np.array_equal(side_ids[-len(expected_suffix) :], expected_suffix)

    window_chars = _INITIAL_WINDOW_CHARS
    while True:
        tail_text = left.text[-window_chars:]
        head_text = right.text[:window_chars]
        tail_ids, head_ids, window_ids = map(
            codec.encode_one, (tail_text, head_text, tail_text + head_text)
        )
        prefix_len = _common_prefix_length(tail_ids, window_ids)
        suffix_len = _common_prefix_length(
            head_ids[::-1], window_ids[prefix_len:][::-1]
        )
        if has_converged(
            left.text, tail_text, left.ids, tail_ids, prefix_len
        ) and has_converged(
            right.text, head_text, right.ids[::-1], head_ids[::-1], suffix_len
        ):
            parts = (
                left.ids[: len(left.ids) - (len(tail_ids) - prefix_len)],
                window_ids[prefix_len : len(window_ids) - suffix_len],
                right.ids[len(head_ids) - suffix_len :],
            )
            return EncodedText(left.text + right.text, np.concatenate(parts))
        window_chars *= 2


def _split_recursively(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return _split_recursively(text[:middle], leaf_chars) + _split_recursively(
        text[middle:], leaf_chars
    )


def _split_into_leaves(leaf_chars: int, batch: pa.RecordBatch) -> Columns:
    leaves_per_doc = [
        _split_recursively(text, leaf_chars) for text in batch["text"].to_pylist()
    ]
    leaf_counts = np.array([len(doc_leaves) for doc_leaves in leaves_per_doc])
    row_indices = np.repeat(np.arange(len(leaves_per_doc)), leaf_counts)
    leaf_texts = [leaf for doc_leaves in leaves_per_doc for leaf in doc_leaves]
    return (
        batch["doc_id"].take(row_indices),
        batch["digest"].take(row_indices),
        concat_ranges(0, leaf_counts),
        leaf_texts,
    )


def _encode(tokenizer: str, texts: pa.Array) -> Columns:
    return [load_codec(tokenizer).encode(texts).to_binary()]


def _merge_leaves(tokenizer: str, leaves: pa.RecordBatch) -> Columns:
    leaves = leaves.sort_by("leaf")
    nodes = list(
        map(
            EncodedText,
            leaves["text"].to_pylist(),
            Ragged.from_binary(leaves["ids"], ID),
        )
    )
    while len(nodes) > 1:
        merged = list(
            map(partial(concatenated, load_codec(tokenizer)), nodes[::2], nodes[1::2])
        )
        nodes = merged + nodes[2 * len(merged) :]
    return leaves["doc_id"][:1], [nodes[0].ids.tobytes()]


def encode(docs: DataFrame, tokenizer: str, leaf_chars: int = 32_768) -> DataFrame:
    """Tokenize each document into ``doc_id`` and ``ids``, identical to encoding its full text in one call.

    Texts of up to ``leaf_chars`` characters form a single leaf and are encoded in their input partition.
    Longer ones use tree concatenation, so no task runs the tokenizer on much more than one leaf.

    A null or empty text yields no tokens. Rows are deduplicated by id, rows with a null id are kept,
    and other columns are ignored.
    """
    texts_df = select_unique_texts(docs)
    is_long = coalesce(F.length("text") > leaf_chars, lit(False))
    long_texts_df = texts_df.where(is_long).withColumn("digest", sha2("text", 256))
    leaves_df = map_batches(
        long_texts_df,
        partial(_split_into_leaves, leaf_chars),
        "doc_id long, digest string, leaf long, text string",
    ).repartition(target_parallelism(docs.sparkSession), "doc_id", "digest", "leaf")
    encode_batch = partial(_encode, tokenizer)
    short_df, leaves_df = (
        with_batch_columns(df, encode_batch, "ids binary", "text")
        for df in (texts_df.where(~is_long), leaves_df)
    )
    merged_df = map_groups(
        leaves_df,
        ["doc_id", "digest"],
        partial(_merge_leaves, tokenizer),
        _ENCODED_SCHEMA,
    )
    return short_df.drop("text").unionByName(merged_df)


def _decode(tokenizer: str, ids: pa.Array) -> Columns:
    return [load_codec(tokenizer).decode(Ragged.from_binary(ids, ID))]


def decode(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode ``ids`` into a new ``decoded`` column, keeping special tokens. Null ids decode to an empty string."""
    return with_batch_columns(
        encoded_df, partial(_decode, tokenizer), "decoded string", "ids"
    )
