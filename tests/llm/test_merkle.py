"""Test Merkle trees against a reference implementation, and diffs against known edit positions."""

import re
from hashlib import sha256

from pyspark.sql.functions import col

from martloom.llm.merkle import (
    first_difference,
    dice_similarity,
    diff_paragraphs,
    build_merkle_tree,
    with_fingerprint,
)
from tests.llm.texts import make_documents_df, make_edge_case_rows
from tests.support import to_multiset, make_df, get_formatted_plan


def reference_merkle_root(text):
    def hash_node(level, content):
        return sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf := hash_node("paragraph", paragraph))
        if leaf[0] in "0123" or not any(re.split(r"[.!?] ", paragraph)):
            sections.append("")
    return hash_node(
        "root",
        "".join(hash_node("section", section) for section in sections if section),
    )


def test_root_hashes_match_reference_without_python_udfs(spark, prose):
    rows = make_edge_case_rows(prose) + [
        (1, "\n".join(prose.words(30_000))),
        (2, "a\n\nb"),
        (3, "a\nb"),
        (4, "b\na"),
        (5, "\n"),
    ]
    result = with_fingerprint(make_documents_df(spark, rows, "tree", "fingerprint"))
    assert to_multiset(result.select("doc_id", "fingerprint")) == to_multiset(
        (doc_id, reference_merkle_root(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Arrow|Pandas", get_formatted_plan(result))
    assert with_fingerprint(make_documents_df(spark, [])).collect() == []


def test_dice_similarity_and_first_difference(spark, prose):
    lines = [prose.text(5) for _ in range(40)]
    text = "\n".join(lines)
    cases = [
        (text, text, 1.0, None),
        (None, "", 1.0, None),
        (text, "", 0.0, 0),
        ("A. B. C. D", "A. B. C. E", 0.6, 0),
    ]
    cases += [
        (text, "\n".join([*lines[:i], "new", *lines[i + 1 :]]), 78 / 82, i)
        for i in range(40)
    ]
    cases += [("\n".join(lines[:i]), text, 2 * i / (i + 42), i) for i in range(1, 40)]
    pairs = make_df(spark, "one string, other string", [case[:2] for case in cases])
    trees = pairs.select(
        "*",
        build_merkle_tree(col("one")).alias("a"),
        build_merkle_tree(col("other")).alias("b"),
    )
    result = trees.select(
        "one",
        "other",
        dice_similarity(col("a"), col("b")),
        first_difference(col("a"), col("b")),
    )
    assert to_multiset(result) == to_multiset(cases)


def test_diff_reports_added_and_removed_paragraphs(spark, prose):
    lines = [prose.text(5) for _ in range(60)]
    edited_lines = [
        *lines[:5],
        "inserted",
        *lines[5:30],
        "changed",
        *lines[31:50],
        *lines[51:],
    ]
    old_rows = [
        (1, "\n".join(lines)),
        (1, "\n".join(lines)),
        (2, "same"),
        (3, "gone"),
        (None, "no id"),
    ]
    new_rows = [(1, "\n".join(edited_lines)), (2, "same"), (4, None)]
    edits = diff_paragraphs(
        *(
            with_fingerprint(make_documents_df(spark, rows, "hash"))
            for rows in (old_rows, new_rows)
        )
    )
    expected = [
        (1, "added", 5),
        (1, "added", 31),
        (1, "removed", 30),
        (1, "removed", 50),
    ]
    assert to_multiset(edits.drop("section")) == to_multiset(
        [*expected, (3, "removed", 0), (4, "added", 0)]
    )
