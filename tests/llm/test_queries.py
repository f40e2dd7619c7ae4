"""Test the full-table queries on the sample corpus against reference digests computed in plain Python."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from martloom.llm import queries
from martloom.llm.tokenizer import ID
from tests.llm.test_near_dedup import brute_force_duplicate_groups
from tests.llm.test_secret_scan import REFERENCE_PATTERNS, reference_secret_spans
from tests.llm.test_suffix_dedup import reference_substring_dedup
from tests.support import to_multiset


@pytest.fixture(scope="module")
def rows(small_dir) -> list[tuple[int, str]]:
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, ID).tobytes()


def digest(content: bytes | str) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def test_encoding_digests(spark, small_dir, rows, tokenizer, plain_ids):
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    encoded = [(doc_id, plain_ids(text)) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(ids),
            digest(pack_token_ids(ids)),
            digest(reference_tokenizer.decode(ids, False)),
        )
        for doc_id, ids in encoded
    ]
    assert to_multiset(queries.encoding_digests(spark, small_dir)) == to_multiset(
        expected
    )


def test_token_file_index_tolerates_shuffle_loss(
    spark, small_dir, rows, plain_ids, losing_shuffles
):
    encoded = {doc_id: [*plain_ids(text), 1] for doc_id, text in rows}
    offsets = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, ids in encoded.items()
    ]
    assert to_multiset(queries.token_file_index(spark, small_dir)) == to_multiset(
        expected
    )


def test_packed_pieces(spark, small_dir, rows, plain_ids):
    encoded = {doc_id: [*plain_ids(text), 2] for doc_id, text in rows}
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, encoded.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(encoded[piece.doc_id][piece.start :][: piece.length])
        )
        assert piece.offset + piece.length <= piece.tier <= 4096


def test_document_groups_tolerates_shuffle_loss(
    spark, small_dir, rows, losing_shuffles
):
    assert to_multiset(queries.document_groups(spark, small_dir)) == to_multiset(
        brute_force_duplicate_groups(rows, 4)
    )


def test_repeated_bytes_removed_tolerates_shuffle_loss(
    spark, small_dir, rows, losing_shuffles
):
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(kept_bytes),
            len(spans),
            digest(kept_bytes),
        )
        for doc_id, spans, kept_bytes in reference_substring_dedup(rows, 50)
    ]
    assert to_multiset(queries.repeated_bytes_removed(spark, small_dir)) == to_multiset(
        expected
    )


def test_removed_passages_occur_earlier_and_no_long_duplicates_remain(
    spark, small_dir, rows
):
    preceding_bytes, first_doc_by_ngram = b"", {}
    for (doc_id, text), row in zip(
        rows, sorted(queries.passages_removed(spark, small_dir).collect()), strict=True
    ):
        data, words = text.encode(), row.text.split(" ")
        assert (row.n_removed, row.n_spans) == (
            len(data) - len(row.text.encode()),
            len(row.removed),
        )
        assert all(
            data[start : start + 80] in preceding_bytes for start, _ in row.removed
        )
        assert all(
            first_doc_by_ngram.setdefault(tuple(words[i : i + 50]), doc_id) == doc_id
            for i in range(len(words) - 49)
        )
        preceding_bytes += data


def test_secret_spans(spark, small_dir, rows):
    expected = []
    for doc_id, text in rows:
        spans = reference_secret_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [kind for kind, _, _ in spans]
        expected.append(
            (doc_id, *map(kinds.count, REFERENCE_PATTERNS), digest(serialized_spans))
        )
    assert to_multiset(
        queries.secret_spans(spark, small_dir).drop("spans")
    ) == to_multiset(expected)


def test_embedding_groups(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet").to_pydict()
    vectors = np.array(table["embedding"])
    labels = np.array(table["label"])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbor_counts = ((vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)).sum(
        axis=1
    ) - 1
    result = queries.embedding_groups(spark, small_dir).select("vec_id", "n_links")
    assert to_multiset(result) == to_multiset(
        zip(table["vec_id"], neighbor_counts.tolist(), strict=True)
    )
