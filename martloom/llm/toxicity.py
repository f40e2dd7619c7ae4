"""Toxicity scoring for documents, with per-language rejection thresholds.

Executors compute hashed word features for a bounded sample of labelled documents, which is used to train
the ``convnet`` model. Scoring and calibration cover all rows. A score depends only on the text.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from martloom.llm.convnet import FEATURES_PER_WORD, ConvNet, fit, hash_word_features
from martloom.llm.corpus import prefilter_by_ids, select_unique_texts
from martloom.llm.minhash import compute_shingle_sets
from martloom.llm.ragged import Ragged
from martloom.llm.tasks import (
    Columns,
    map_batches,
    unique_column_name,
    with_batch_columns,
)
from martloom.operators.lookup import lookup_dimension
from martloom.sources.scratch import materialize_to_parquet

_SKETCH_HASHES = 8
_SCORE_BINS = 100


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per id, resolving conflicting labels as toxic."""
    valid_labels = labels.where("doc_id is not null and toxic is not null")
    return valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean").cast("int")).alias("toxic")
    )


def _sample_by_label(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> dict[int, int]:
    """Map sampled ids to labels. For each label, take the lowest-hash ids that fit the row and byte limits."""
    text_sizes = texts.select(
        "doc_id", coalesce(octet_length("text"), lit(0)).alias("size")
    )
    labelled = materialize_to_parquet(text_sizes.join(labels, "doc_id"))
    sampled_labels = {}
    for label in (0, 1):
        remaining_bytes = max_bytes
        for row in (
            labelled.where(col("toxic") == label)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .take(max_rows)
        ):
            if row.size <= remaining_bytes:
                sampled_labels[row.doc_id], remaining_bytes = (
                    label,
                    remaining_bytes - row.size,
                )
    return sampled_labels


def _build_examples(batch: pa.RecordBatch) -> Columns:
    words, features = hash_word_features(batch["text"])
    features_by_text = Ragged(
        features[words.values].ravel(), FEATURES_PER_WORD * words.offsets
    )
    sketches = Ragged.of(
        [
            shingles[:_SKETCH_HASHES]
            for shingles in compute_shingle_sets(batch["text"], 3)
        ],
        np.uint64,
    )
    return batch["doc_id"], features_by_text.to_binary(), sketches.to_binary()


def _skip_near_duplicates(
    examples: Iterable[Sequence], labels: dict[int, int]
) -> Iterator[tuple[np.ndarray, int]]:
    """Skip near-duplicates within each label, so the words of a frequently copied text are not overweighted."""
    seen = {0: set(), 1: set()}
    for doc_id, features, sketch in examples:
        label = labels[doc_id]
        hashes = set(np.frombuffer(sketch, np.uint64).tolist())
        if 2 * len(hashes & seen[label]) <= len(hashes):
            yield np.frombuffer(features, np.uint32).reshape(
                -1, FEATURES_PER_WORD
            ), label
        seen[label] |= hashes


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 16 * 2**20,
) -> ConvNet:
    """Train the classifier on the full texts of ``docs`` that have a label in ``labels`` (``doc_id``, ``toxic``).

    The sample contains at most ``sample_rows`` documents and ``sample_bytes`` of text for each of the two
    labels, which also bounds the model size. Training is deterministic for the same input rows.

    Null ids and null labels are ignored, and rows are deduplicated by id. With no labels, every text scores 1/3.
    """
    texts = select_unique_texts(docs)
    sampled_labels = _sample_by_label(
        texts, _deduplicate_labels(labels), sample_rows, sample_bytes
    )
    sampled_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(sampled_labels.keys(), pa.int64())})
    )
    sampled_texts = texts.join(broadcast(sampled_ids), "doc_id", "semi")
    examples = map_batches(
        sampled_texts, _build_examples, "doc_id long, features binary, sketch binary"
    )
    return fit(_skip_near_duplicates(sorted(examples.collect()), sampled_labels))


def _score_batch(model: ConvNet, texts: pa.Array) -> Columns:
    return [model.scores(texts)]


def with_toxicity_score(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Add or replace ``score`` (0 to 1), computed on the untruncated ``text``. Null text is treated as empty.

    Rows are scored independently, without a shuffle, so duplicate rows and rows with a null id are kept.
    """
    return with_batch_columns(
        docs, partial(_score_batch, model), "score double", "text"
    )


def calibrate_language_thresholds(
    scored: DataFrame, labels: DataFrame, default: float, min_examples: int = 20
) -> DataFrame:
    """Return each ``lang`` with the ``threshold``, in steps of 0.01, that maximizes F1 over its labelled rows.

    Ties go to the threshold closest to ``default``. Null is treated as a separate language. Languages with
    fewer than ``min_examples`` of either label are omitted. Scores are binned before the window function,
    so each language has at most a hundred rows regardless of its size.
    """
    labelled = (
        scored.select("doc_id", "lang", "score")
        .distinct()
        .join(_deduplicate_labels(labels), "doc_id")
    )
    counts = labelled.groupBy(
        "lang", floor(col("score") * _SCORE_BINS).alias("bin")
    ).agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
    candidates = counts.withColumn(
        "cut", explode(sequence(lit(1), lit(_SCORE_BINS - 1)))
    )
    metrics = candidates.groupBy("lang", "cut").agg(
        expr("least(sum(toxic), sum(clean)) as examples"),
        expr(
            "try_divide(2 * sum(if(bin >= cut, toxic, 0)), sum(toxic + if(bin >= cut, toxic + clean, 0))) as f1"
        ),
    )
    metrics = metrics.where(col("examples") >= min_examples).withColumn(
        "threshold", col("cut") / _SCORE_BINS
    )
    rank_window = Window.partitionBy("lang").orderBy(
        desc("f1"), F.abs(col("threshold") - default), "cut"
    )
    return (
        metrics.withColumn("rank", row_number().over(rank_window))
        .where("rank = 1")
        .select("lang", "threshold")
    )


def apply_thresholds(
    scored: DataFrame, thresholds: DataFrame, default: float
) -> DataFrame:
    """Add or replace ``threshold`` (by ``lang``, or else ``default``) and ``rejected`` (``score >= threshold``)."""
    struct_col = unique_column_name(scored)
    nested = scored.select(struct("*").alias(struct_col), "doc_id", "lang")
    joined = lookup_dimension(
        nested,
        materialize_to_parquet(thresholds),
        "lang",
        match_null=True,
        row_id=["doc_id"],
    )
    threshold = coalesce("threshold", lit(default))
    updated_struct = (
        col(struct_col)
        .withField("threshold", threshold)
        .withField("rejected", col(struct_col)["score"] >= threshold)
    )
    return joined.select(updated_struct.alias(struct_col)).select(f"{struct_col}.*")


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    default: float = 0.5,
    model: ConvNet | None = None,
) -> DataFrame:
    """Add or replace ``score``, ``threshold`` and ``rejected``. Requires ``doc_id``, ``text`` and ``lang``.

    Thresholds are calibrated on all labelled documents. If no ``model`` is given, one is trained first.
    All rows are kept, text is never shuffled or materialized, and empty input produces empty output.
    """
    model = model or train_classifier(docs, labels)
    labelled, _ = prefilter_by_ids(docs.select("doc_id", "text", "lang"), labels)
    thresholds = calibrate_language_thresholds(
        with_toxicity_score(labelled, model), labels, default
    )
    return apply_thresholds(with_toxicity_score(docs, model), thresholds, default)
