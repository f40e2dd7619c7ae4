"""Synthetic documents for tests."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

Row = tuple[int | None, str | None]


class TextGenerator(random.Random):
    """Generate random words that rarely repeat, so the only duplicate texts are those a test adds on purpose."""

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(string.ascii_lowercase + "éß", k=self.randint(2, 9)))
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.text(1)
        return " ".join(words)


def make_edge_case_rows(generator: TextGenerator) -> list[Row]:
    """Return rows with nulls, blanks, duplicate rows and ids, extreme ids, non-Latin scripts, and long or repetitive texts."""
    duplicate_text = generator.text(70)
    null_id_text = generator.text(70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r "),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, "a smaller text under a repeated id"),
        (9005, "the greater text under a repeated id"),
        (9005, None),
        (None, null_id_text),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
        (
            9006,
            "ÀB c\x00d\x00 \x1c ẹ́ J̌ İ ΑΣ 日本語のテキスト 🙂🙂 <|endoftext|>it's",
        ),
        (9007, generator.text(30_000)),
        (9008, "a" * 40_000),
        (9009, "the same short line, again and again.\n" * 2_000),
        (-(2**63), "first"),
        (2**63 - 1, "last"),
    ]


def deduplicate_by_id(rows: Iterable[Row]) -> list[Row]:
    """Return the row with the greatest text for each id, sorted by id, followed by the distinct null-id rows."""
    rows = sorted(
        set(rows), key=lambda row: (row[1] is not None, (row[1] or "").encode())
    )
    text_by_id = {doc_id: text for doc_id, text in rows if doc_id is not None}
    return sorted(text_by_id.items()) + [row for row in rows if row[0] is None]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], *extra_columns: str
) -> DataFrame:
    """Build a documents DataFrame with three partitions. Each of ``extra_columns`` holds its own name as a literal."""
    docs_df = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs_df.select("*", *[lit(name).alias(name) for name in extra_columns])
