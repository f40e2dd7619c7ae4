"""Test the suffix array against a naive sort, and substring deduplication against a sliding-window reference."""

import random
import re

import numpy as np
import pytest

from martloom.llm.difference_cover import build_suffix_array
from martloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.texts import make_documents_df, make_edge_case_rows, deduplicate_by_id
from tests.support import to_multiset


def reference_substring_dedup(rows, length):
    seen = set()
    for doc_id, text in deduplicate_by_id(rows):
        data = (text or "").encode()
        windows = (
            [data[start : start + length] for start in range(len(data) - length + 1)]
            if doc_id is not None
            else []
        )
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"x" * length
        seen.update(windows)
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        ), kept_bytes


def collect_dedup_result(result):
    return to_multiset(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result.collect()
    )


@pytest.mark.parametrize("depth", [1, 4, 10, 50, 1000])
def test_suffix_array_is_sorted_to_given_depth(depth):
    rng = random.Random(depth)
    for size in [*range(40), 200, 201, 202]:
        for alphabet in ([1], [1, 2], [1, 1, 1, 1, 1, 1, 2], range(1, 257), [5, 2**30]):
            symbols = rng.choices(alphabet, k=size)
            suffix_array = build_suffix_array(
                np.array(symbols, np.int64), depth
            ).tolist()
            assert sorted(suffix_array) == list(range(size))
            assert [symbols[start : start + depth] for start in suffix_array] == sorted(
                symbols[start : start + depth] for start in suffix_array
            )


def test_removes_substrings_seen_in_earlier_documents(spark):
    rows = [
        (1, "0123456789 and 0123456789"),
        (2, "<0123456>"),
        (3, "<01234567>"),
        (4, "789 and"),
        (5, " 0123456789"),
    ]
    result = (
        remove_repeated_bytes(make_documents_df(spark, rows), length=8)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_bytes.decode() for row in result] == [
        "0123456789 and 0123456789",
        "<0123456>",
        ">",
        "789 and",
        "",
    ]


@pytest.mark.parametrize(("length", "hot_documents"), [(50, 10_000), (50, 4), (12, 4)])
def test_dedup_matches_sliding_window_reference(
    spark, prose, tiny_batches, length, hot_documents
):
    passages = [prose.text(n_words) for n_words in (6, 9, 12, 60, 200)] + [
        "ab" * 70,
        "a" * 51,
        "語" * 17,
        "\x00" * 60,
    ]
    rows = [
        (
            doc_id,
            "".join(
                prose.choice(
                    [prose.text(4), prose.choice(passages)[prose.randrange(9) :]]
                )
                for _ in range(4)
            ),
        )
        for doc_id in prose.sample(range(500), 150)
    ]
    rows += [
        (600 + n_edits, prose.edited(passages[4], n_edits)) for n_edits in range(8)
    ] + make_edge_case_rows(prose)
    result = remove_repeated_bytes(
        make_documents_df(spark, rows, "tags", "_work", "removed"),
        length,
        hot_documents,
    )
    assert collect_dedup_result(result) == to_multiset(
        reference_substring_dedup(rows, length)
    )
    assert result.columns == [
        "doc_id",
        "text",
        "tags",
        "_work",
        "removed",
        "kept_bytes",
    ]


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, None)]])
def test_empty_or_short_inputs_are_unchanged(spark, rows):
    assert collect_dedup_result(
        remove_repeated_bytes(make_documents_df(spark, rows))
    ) == to_multiset(reference_substring_dedup(rows, 50))
