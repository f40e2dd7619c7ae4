"""Document fingerprints as Merkle trees, built with SQL functions alone.

A leaf is the SHA-256 of a paragraph, that is, of a line. A section hashes its paragraphs' hashes, and
the root those of the sections. A section ends at a blank line, or at a paragraph that its own hash
picks, one in four. Inserting text therefore changes one branch and leaves the later ones as they were.

Equal roots mean equal texts, and the branches that differ show where two texts do. Each leaf also lists
its sentences' hashes, so that a lightly edited paragraph still counts towards likeness.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    equal_null,
    flatten,
    get,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from martloom.llm.corpus import deduplicate_by_id


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed one time, however often a lambda inside ``body`` reads it."""
    return transform(array(value), body)[0]


def _node_hash(level: str, content: Column) -> Column:
    """The level is part of the hash, so that no text can pose as an inner node."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _build_leaf(paragraph: Column) -> Column:
    sentences = F.filter(split(paragraph, r"[.!?] "), lambda sentence: sentence != "")
    return struct(
        _node_hash("paragraph", paragraph).alias("hash"),
        transform(sentences, lambda sentence: xxhash64(sentence)).alias("sentences"),
    )


def _build_sections(leaves: Column) -> Column:
    def opens_section(number: Column) -> Column:
        before = get(leaves, number - 1)
        return (number == 0) | (before["hash"] < "4") | (size(before["sentences"]) == 0)

    def section(first: Column, following: Column) -> Column:
        return _evaluate_once(
            F.slice(leaves, first + 1, coalesce(following, size(leaves)) - first),
            lambda own: struct(
                _node_hash("section", array_join(own["hash"], "")).alias("hash"),
                first.alias("first_paragraph"),
                own.alias("paragraphs"),
            ),
        )

    return _evaluate_once(
        F.filter(sequence(lit(0), size(leaves) - 1), opens_section),
        lambda firsts: zip_with(firsts, F.slice(firsts, 2, size(firsts)), section),
    )


def build_merkle_tree(text: Column) -> Column:
    """A struct of ``root`` and ``sections``, each with ``hash``, ``first_paragraph`` and ``paragraphs``.

    Null has the tree of the empty text. The work is linear in the length of the text.
    """
    leaves = transform(split(coalesce(text, lit("")), "\n"), _build_leaf)
    return _evaluate_once(
        _evaluate_once(leaves, _build_sections),
        lambda sections: struct(
            _node_hash("root", array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        ),
    )


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``tree``, the Merkle tree of ``text``, and ``fingerprint``, its root.

    Each row stands alone, so repeated rows and rows without an id stay. A null text counts as empty.
    Columns that already have one of the two names are replaced.
    """
    return docs.withColumn("tree", build_merkle_tree(col("text"))).withColumn(
        "fingerprint", col("tree.root")
    )


def _paragraphs(tree: Column) -> Column:
    return flatten(tree["sections"]["paragraphs"])


def dice_similarity(tree: Column, other: Column) -> Column:
    """The Dice coefficient of two trees' distinct sentences and roots: 1 for equal texts only, 0 for unrelated ones."""
    ours, theirs = (
        array_distinct(flatten(_paragraphs(side)["sentences"]))
        for side in (tree, other)
    )
    shared = size(array_intersect(ours, theirs))
    return when(tree["root"] == other["root"], 1.0).otherwise(
        2 * shared / (size(ours) + size(theirs) + 2)
    )


def first_difference(tree: Column, other: Column) -> Column:
    """The number, from 0, of the first paragraph in which two trees differ; null if they are equal."""

    def first_unequal(ours: Column, theirs: Column) -> Column:
        return (
            array_position(zip_with(ours["hash"], theirs["hash"], equal_null), False)
            - 1
        ).cast("int")

    def within(section: Column) -> Column:
        ours = get(tree["sections"], section)
        theirs = get(other["sections"], section)
        paragraph = coalesce(
            first_unequal(ours["paragraphs"], theirs["paragraphs"]), lit(0)
        )
        return coalesce(ours, theirs)["first_paragraph"] + paragraph

    return _evaluate_once(first_unequal(tree["sections"], other["sections"]), within)


def diff_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """The paragraphs that only one of two versions of a document has. Both tables hold ``doc_id`` and ``tree``.

    Returns ``doc_id``, ``change`` (``removed`` or ``added``) and the ``section`` and ``paragraph``
    numbers, from 0, in the version that has the paragraph. Only differing roots and sections are
    opened, and no text is read. Text that was merely moved is no edit. All paragraphs of a document
    that one table lacks are listed. A repeated id counts once, and rows without an id are ignored.
    """

    def unmatched(ours: DataFrame, theirs: DataFrame) -> tuple[DataFrame, DataFrame]:
        return ours.join(theirs, ["doc_id", "hash"], "anti"), theirs.join(
            ours, ["doc_id", "hash"], "anti"
        )

    def roots(version: DataFrame) -> DataFrame:
        known = version.where("doc_id is not null").selectExpr(
            "doc_id", "tree.root as hash", "tree.sections"
        )
        return deduplicate_by_id(known, content="hash")

    def sections(root: DataFrame) -> DataFrame:
        opened = root.selectExpr("doc_id", "posexplode(sections) as (section, node)")
        return opened.select("doc_id", "section", "node.*")

    def paragraphs(section: DataFrame) -> DataFrame:
        opened = section.selectExpr(
            "doc_id",
            "section",
            "first_paragraph",
            "posexplode(paragraphs.hash) as (at, hash)",
        )
        return opened.selectExpr(
            "doc_id", "section", "first_paragraph + at as paragraph", "hash"
        )

    sides = old, new
    for level in (roots, sections, paragraphs):
        sides = unmatched(*map(level, sides))
    removed, added = (
        side.select("doc_id", lit(change).alias("change"), "section", "paragraph")
        for side, change in zip(sides, ("removed", "added"), strict=True)
    )
    return removed.unionByName(added)
