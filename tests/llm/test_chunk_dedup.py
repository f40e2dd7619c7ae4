"""Tests for content-defined chunking and for removing only the later occurrences of repeated passages."""

import numpy as np

from martloom.llm.chunk_dedup import (
    split_into_chunks,
    gear_hashes,
    remove_repeated_passages,
)
from martloom.llm.suffix_dedup import remove_repeated_bytes
from martloom.sources.scratch import materialize_to_parquet
from tests.llm.texts import make_documents_df, make_edge_case_rows, deduplicate_by_id
from tests.support import to_multiset, list_scratch_files, measure_shuffle_bytes


def test_vectorized_gear_hash_matches_rolling_hash():
    gear_table = [
        int(gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)
    ]
    data = np.random.default_rng(0).integers(0, 256, 300, np.uint8)
    state = 0
    expected = []
    for byte in data:
        state = ((state << 1) + gear_table[byte]) % 2**16
        expected.append(state)
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_text_and_are_stable_under_insertions(spark, prose):
    text = prose.text(3000)
    rows = [
        (1, text),
        (2, "x" + text[:9000] + "inserted" + text[9000:]),
        (3, None),
        (4, "a"),
        (5, "a" * 1000),
    ]
    chunks = (
        split_into_chunks(make_documents_df(spark, rows).coalesce(1))
        .orderBy("start")
        .collect()
    )
    for doc_id, doc_text in rows:
        doc_chunks = [chunk for chunk in chunks if chunk.doc_id == doc_id]
        ends = [0] + [chunk.start + chunk.length for chunk in doc_chunks]
        assert [chunk.start for chunk in doc_chunks] + [
            len((doc_text or "").encode())
        ] == ends
    original_digests, edited_digests = (
        {chunk.digest for chunk in chunks if chunk.doc_id == doc_id}
        for doc_id in (1, 2)
    )
    assert (
        300 < len(original_digests) < 600
        and len(original_digests - edited_digests) <= 4
    )
    assert max(chunk.length for chunk in chunks) <= 192


def test_removes_later_duplicate_passages_in_full(
    spark, prose, as_if_huge, tiny_batches
):
    passages = [prose.text(55) for _ in range(40)]
    rows, expected, seen = [], {}, set()
    for doc_id in range(200):
        prefix = f"{prose.text(doc_id % 30)} <{doc_id}"
        suffix = f"{doc_id}> {prose.text(20)}"
        passage = (
            passages[0]
            if doc_id % 3 == 0
            else prose.choice([*passages, prose.text(55)])
        )
        rows.append((doc_id, f"{prefix} {passage} {suffix}"))
        expected[doc_id] = f"{prefix} {suffix}" if passage in seen else rows[-1][1]
        seen.add(passage)
    result = remove_repeated_passages(make_documents_df(spark, rows[::-1]))
    assert {row.doc_id: row.text for row in result.collect()} == expected


def test_removes_duplicate_whose_lines_appeared_earlier_in_other_orders(
    spark, prose, as_if_huge, tiny_batches
):
    lines = [prose.text(4) for _ in range(20)]
    texts = ["\n".join(prose.sample(lines, 15)) for _ in range(1500)]
    duplicates = texts[-50:] + [
        f"<{i}> {text} <{i}>" for i, text in enumerate(texts[-100:-50])
    ]
    result = (
        remove_repeated_passages(
            make_documents_df(spark, list(enumerate(texts + duplicates)))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert result[0].text == texts[0]
    assert [row.text for row in result[1500:]] == [""] * 50 + [
        f"<{i}>  <{i}>" for i in range(50)
    ]


def test_min_length_is_exact_even_between_long_duplicates(spark, prose):
    def make_passage(size: int) -> str:
        return prose.text(size).encode("ascii", "ignore").decode()[: size - 1] + "."

    rows, expected = [], {}
    for doc_id in range(30):
        parts = [f" {make_passage(size - 2)} " for size in (900, 128, 700, 127, 128)]
        rows += [(doc_id, "+".join(parts)), (100 + doc_id, "-".join(parts))]
        expected |= {doc_id: "+".join(parts), 100 + doc_id: f"- - -{parts[3]}- "}
    assert {
        row.doc_id: row.text
        for row in remove_repeated_passages(make_documents_df(spark, rows)).collect()
    } == expected


def test_removes_periodic_passages_at_any_offset(spark, prose):
    runs = [
        " ".join([unit] * count)
        for unit, count in (("to", 52), ("of", 61), ("a", 70), ("up and", 30))
    ]
    rows = [
        (doc_id, f"{prose.text(20)} ( {run} {run} ) {prose.text(20)}")
        for doc_id, run in enumerate(runs)
    ]
    expected = dict(rows)
    for doc_id in range(10, 50):
        prefix = f"{prose.text(doc_id)} <{doc_id}"
        suffix = f"{doc_id}> {prose.text(20)}"
        rows.append((doc_id, f"{prefix} {runs[doc_id % 4]} {suffix}"))
        expected[doc_id] = f"{prefix} {suffix}"
    assert {
        row.doc_id: row.text
        for row in remove_repeated_passages(make_documents_df(spark, rows)).collect()
    } == expected


def test_keeps_short_and_within_document_repeats_and_respects_utf8_boundaries(
    spark, prose
):
    line = prose.text(12)
    cjk_text = "".join(chr(prose.randrange(0x4E00, 0x9000)) for _ in range(300))
    rows = [
        (1, f"{line} 丁{cjk_text}丁"),
        (2, f"{prose.text(30)} {line}"),
        (3, f"倁{cjk_text}七"),
        (4, line),
    ]
    rows.append((5, prose.text(60) * 3))
    result = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        rows[0][1],
        rows[1][1],
        "倁七",
        line,
        rows[4][1],
    ]
    assert [[tuple(span) for span in row.removed] for row in result] == [
        [],
        [],
        [(3, 903)],
        [],
        [],
    ]


def test_edge_case_rows_are_unchanged_except_for_repeats(spark, prose):
    rows = make_edge_case_rows(prose)
    rows.append((9100, dict(rows)[9007]))
    result = remove_repeated_passages(
        make_documents_df(spark, rows, "sources", "_work", "removed"),
        within_documents=True,
    )
    assert result.columns == ["doc_id", "text", "sources", "_work", "removed"]
    actual = result.select("doc_id", "text").collect()
    texts = dict(actual)
    repetitive_ids = (9008, 9009, 9100)
    assert (
        texts[9100] == ""
        and 0 < len(texts[9008]) <= 192
        and texts[9009].startswith("the same short line")
    )
    assert len(texts[9009]) < 200
    unchanged_rows = [
        row for row in deduplicate_by_id(rows) if row[0] not in repetitive_ids
    ]
    assert to_multiset(
        row for row in actual if row.doc_id not in repetitive_ids
    ) == to_multiset(unchanged_rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_unaffected_texts_are_not_shuffled_and_scratch_tables_are_deleted_early(
    spark, prose, as_if_huge, monkeypatch
):
    def spy_remove_repeated_bytes(candidates_df, length):
        scratch_tables.update(
            file.parent for file in list_scratch_files(spark) - initial_files
        )
        return remove_repeated_bytes(candidates_df, length)

    rows = [(doc_id, prose.text(200)) for doc_id in range(200)]
    docs = materialize_to_parquet(make_documents_df(spark, [*rows, (200, rows[0][1])]))
    scratch_tables = set()
    initial_files = list_scratch_files(spark)
    monkeypatch.setattr(
        "martloom.llm.chunk_dedup.remove_repeated_bytes", spy_remove_repeated_bytes
    )
    result = remove_repeated_passages(docs)
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        [*rows, (200, "")]
    )
    assert measure_shuffle_bytes(result) < sum(len(text) for _, text in rows) / 20
    assert len(scratch_tables) == 1
