"""Tests for the toxicity classifier: held-out accuracy, the pooled forward pass and threshold calibration."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from martloom.llm.convnet import KERNEL_WIDTHS, fit, hash_word_features
from martloom.llm.queries import toxicity_scores
from martloom.llm.toxicity import (
    classify_toxicity,
    calibrate_language_thresholds,
    train_classifier,
    apply_thresholds,
)
from tests.llm.texts import TextGenerator, make_documents_df, make_edge_case_rows
from tests.support import to_multiset, make_df

# Nonsense words used as placeholders for real insults.
INSULTS = ["grobnik", "zlurf", "wexmoth", "quibbax"]
LABEL_SCHEMA = "doc_id long, toxic int"


def trained_on(texts, labels):
    words, features = hash_word_features(pa.array(texts))
    return fit(zip((features[row] for row in words), labels, strict=True))


def make_labelled_texts(generator, count, toxic_phrases, benign_phrases=("",)):
    vocabulary = TextGenerator(1).words(300)
    labels = [i % 4 == 0 for i in range(count)]

    def make_filler():
        return " ".join(generator.choices(vocabulary, k=generator.randint(1, 30)))

    return [
        f"{make_filler()} {generator.choice(toxic_phrases if label else benign_phrases)} {make_filler()}"
        for label in labels
    ], labels


@pytest.fixture(scope="module")
def model():
    return trained_on(*make_labelled_texts(TextGenerator(2), 400, INSULTS))


def test_wide_filters_learn_multi_word_phrases(prose):
    texts, labels = make_labelled_texts(
        prose, 2500, ["rotten egg"], ["egg rotten", "rotten to the egg"]
    )
    scores = trained_on(texts[:2000], labels[:2000]).scores(pa.array(texts[2000:]))
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.95


def test_learns_word_at_end_of_long_training_texts(prose):
    filler = " ".join(prose.choices(prose.words(300), k=20_000))
    classifier = trained_on([f"{filler} zlurf"] * 8 + [filler] * 8, [1] * 8 + [0] * 8)
    assert (
        classifier.scores(pa.array([f"zlurf {filler}", filler])) > 0.5
    ).tolist() == [True, False]


def test_chunked_pooling_matches_naive_forward_pass(model, prose):
    texts = [
        None,
        "",
        "zlurf",
        *make_labelled_texts(prose, 900, INSULTS)[0],
        prose.text(20_000) + " WEXMOTH!",
    ]
    embedding_by_feature = dict(
        zip(model.features.tolist(), model.embeddings, strict=False)
    )
    padding = model.embeddings[-1]
    max_width = max(KERNEL_WIDTHS)
    pooled = []
    words, features = hash_word_features(pa.array(texts))
    for row in words:
        vectors = [
            sum(embedding_by_feature.get(feature, padding) for feature in word)
            for word in features[row].tolist()
        ]
        vectors += [padding] * max_width
        windows = [
            np.concatenate(vectors[start : start + max_width])
            for start in range(len(row) + 1)
        ]
        pooled.append((windows @ model.filters).max(axis=0))
    scores = model.scores(pa.array(texts))
    np.testing.assert_allclose(
        scores, model.head(np.array(pooled), words.lengths)[1], atol=1e-5
    )
    assert scores[0] == scores[1] < 0.3 and min(scores[2], scores[-1]) > 0.7


def test_training_is_deterministic_and_robust_to_near_duplicates(spark, prose):
    texts, labels = make_labelled_texts(prose, 300, INSULTS)
    texts += [
        f"zlurf said the harmless heron to its many friends {n}" for n in range(99)
    ]
    labels += [True] * 99
    docs_df = make_documents_df(
        spark, [*enumerate(texts), *make_edge_case_rows(prose)], "toxic", "size"
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [
            *enumerate(map(int, labels)),
            (0, 0),
            (None, 1),
            (9001, 0),
            (9004, None),
            (-5, 1),
        ],
    )
    classifier = train_classifier(docs_df, labels_df)
    retrained = train_classifier(docs_df.repartition(5), labels_df)
    assert np.array_equal(classifier.embeddings, retrained.embeddings)
    assert (
        classifier.scores(pa.array(["the harmless heron", "grobnik"])) > 0.5
    ).tolist() == [False, True]
    assert (
        len(train_classifier(docs_df, labels_df, sample_rows=5).features)
        < len(classifier.features) / 2
    )


def test_scores_and_classifies_every_edge_case_row(spark, model, prose):
    rows = make_edge_case_rows(prose)
    docs_df = make_documents_df(spark, rows, "lang", "score", "threshold", "_key")
    classified_df = classify_toxicity(
        docs_df, make_df(spark, LABEL_SCHEMA, [(9001, 0), (None, 1)]), 0.7, model
    )
    actual_df = classified_df.where("score between 0 and 1").select(
        "doc_id", "threshold", "rejected", "_key"
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, 0.7, False, "_key") for doc_id, _ in rows
    )


def test_empty_training_set_rejects_nothing(spark):
    empty_docs_df = make_documents_df(spark, [], "lang")
    empty_labels_df = make_df(spark, LABEL_SCHEMA, [])
    untrained = train_classifier(empty_docs_df, empty_labels_df)
    assert untrained.scores(pa.array(["any text", None])).tolist() == pytest.approx(
        [1 / 3, 1 / 3]
    )
    assert classify_toxicity(empty_docs_df, empty_labels_df).collect() == []


def test_calibration_picks_best_threshold_nearest_default_per_language(spark):
    scores = {
        "low": (0.105, 0.305),
        "high": (0.805, 0.95),
        "wide": (0.1, 0.9),
        None: (0.015, 0.025),
    }
    rows = [
        (lang, pair[toxic], toxic)
        for lang, pair in scores.items()
        for toxic in [0, 1] * 20
    ]
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1)] * 2
    scored_df = make_df(
        spark,
        "doc_id long, lang string, score double, toxic int",
        [(n, *row) for n, row in enumerate(rows)],
    )
    thresholds_df = calibrate_language_thresholds(scored_df, scored_df, 0.5)
    assert dict(thresholds_df.collect()) == {
        "low": 0.3,
        "high": 0.81,
        "wide": 0.5,
        None: 0.02,
    }
    misclassified_df = apply_thresholds(scored_df, thresholds_df, 0.5).where(
        "rejected != (toxic = 1)"
    )
    assert to_multiset(misclassified_df.select("lang")) == to_multiset(
        [("rare",), ("rare",)]
    )


def test_held_out_f1_score_on_sample_corpus(spark, large_dir):
    held_out_df = toxicity_scores(spark, large_dir).where("held_out")
    labelled_df = held_out_df.join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.agg(
            expr("2 * sum(predicted * toxic) / sum(predicted + toxic)")
        ).first()[0]
        > 0.95
    )
