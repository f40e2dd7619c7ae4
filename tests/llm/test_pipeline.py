"""Test that each pipeline stage drops or edits the expected documents and leaves clean ones unchanged."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from martloom.llm.tokenizer import ID
from martloom.sources.scratch import materialize_to_parquet
from tests.llm.texts import make_documents_df, make_edge_case_rows, deduplicate_by_id
from tests.support import to_multiset, make_df

CONFLICTING_COLUMNS = (
    "score",
    "rejected",
    "kept",
    "removed",
    "n_secrets",
    "row",
    "_work",
)


@pytest.fixture
def write_input(spark, tmp_path):
    def write(rows, labels):
        docs = make_documents_df(spark, rows, "source", *CONFLICTING_COLUMNS)
        docs = docs.selectExpr(
            "*",
            "if(doc_id % 2 = 0, 'en', null) as lang",
            "bigint(length(text)) as n_chars",
        )
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        make_df(spark, "doc_id long, toxic int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_drops_or_edits_expected_documents(
    spark, prose, plain_ids, write_input
):
    # The toxic word and the password are fake.
    passage = prose.text(60)
    padding = [f"{n} {prose.text(80)} {n}" for n in range(4)]
    clean_rows = [(n, prose.text(100)) for n in range(60)] + [
        (300, f"{padding[0]} {passage} {padding[1]}")
    ]
    clean_rows += make_edge_case_rows(prose)
    toxic_rows = [
        (100 + n, f"{prose.text(30)} grobnik {prose.text(30)}") for n in range(30)
    ]
    duplicate_rows = [(200, clean_rows[0][1]), (201, prose.edited(clean_rows[1][1], 1))]
    rows_to_edit = [
        (301, f"{padding[2]} {passage} {padding[3]}"),
        (302, passage),
        (400, "my password=made-up-value here"),
    ]
    input_dir = write_input(
        clean_rows + toxic_rows + duplicate_rows + rows_to_edit,
        [(n, int(n >= 100)) for n in [*range(50), *range(100, 125)]],
    )

    docs, dropped_ids_by_stage = (
        spark.read.parquet(f"{input_dir}/documents.parquet"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_to_parquet(stage(spark, docs, input_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids_by_stage.append(
            {row.doc_id for row in docs.collect()}
            - {row.doc_id for row in output_df.collect()}
        )
        docs = output_df
    assert dropped_ids_by_stage == [set(range(100, 130)), {200, 201}, {302}, set()]
    # The long run of "a" in document 9008 is valid hex, so it is redacted as a secret.
    edited_texts = {
        301: f"{padding[2]} {padding[3]}",
        400: "my [REDACTED] here",
        9008: "[REDACTED]",
    }
    expected = [
        *deduplicate_by_id(row for row in clean_rows if row[0] not in edited_texts),
        *edited_texts.items(),
    ]
    result = docs.select("doc_id", "text", "n_chars", *CONFLICTING_COLUMNS)
    assert to_multiset(result) == to_multiset(
        (doc_id, text, None if text is None else len(text), *CONFLICTING_COLUMNS)
        for doc_id, text in expected
    )

    token_ids_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, input_dir)
        .where("doc_id is not null")
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, ID).tolist()
    assert token_ids_by_doc == {
        doc_id: [*plain_ids(text), 2] for doc_id, text in expected if doc_id is not None
    }


def test_empty_corpus_returns_no_rows(spark, write_input):
    assert corpus_pipeline.run(spark, write_input([], [])).collect() == []
