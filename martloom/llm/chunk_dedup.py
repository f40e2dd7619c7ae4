"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes, and a chunk ends at each local maximum of the hash.
Boundaries therefore depend only on nearby content and resynchronize after an insertion. Chunks are
deduplicated by digest. Each duplicate is then compared byte by byte with the text around its first
occurrence, which verifies the digest match and extends it to the passage's exact ends in adjacent chunks.

This confirms most duplicates, but misses those whose chunks all first occurred in other contexts and those
that contain no complete chunk. Confirmed spans are therefore pruned from the texts, and the remainder is searched
with a sliding window of ``min_bytes`` bytes. A window's first occurrence is never pruned, so no source is lost.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, min_by, struct

from martloom.llm.corpus import deduplicate_by_id, prefilter_by_ids, join_doc_results
from martloom.llm.ragged import (
    Ragged,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    sliding_extreme,
    find_true_runs,
)
from martloom.llm.suffix_dedup import remove_repeated_bytes
from martloom.llm.tasks import Columns, in_phases, map_batches, with_batch_columns
from martloom.operators.lookup import lookup_dimension
from martloom.sources.scratch import materialize_to_parquet

_GEAR_TABLE = splitmix64(np.arange(1, 257)).astype(np.uint16)
# Duplicates are compared with their source in segments of at most this many bytes, plus context on both sides.
_SEGMENT_BYTES = 4096
_MAX_WORD_BYTES = 40
_WHITESPACE = b" \t\n\v\f\r"
# Marks a gap in a pruned text. This byte is invalid in UTF-8, so a window with a gap can only match another with a gap.
_GAP_MARKER = b"\xff"
_SPANS_TYPE = "array<struct<start:long, end:long>>"

Span = tuple[int, int]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash ``hash = (hash << 1) + gear[byte]`` at every byte, by window doubling."""
    hashes = _GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def chunk_offsets(texts: Ragged, chunk_bytes: int) -> np.ndarray:
    """Return the chunk start offsets of a batch, followed by its end offset. Documents are chunked independently.

    Chunks are about ``chunk_bytes`` long and capped at four times that. The cap only matters where
    the text is too repetitive for the hash to have a local maximum.
    """
    radius = chunk_bytes // 2
    max_chunk_bytes = 4 * chunk_bytes
    hashes = gear_hashes(texts.values)
    window_max = sliding_extreme(np.maximum, hashes, radius)
    center_hashes = hashes[radius:-radius]
    peaks = radius + np.flatnonzero(
        (center_hashes > window_max[: len(center_hashes)])
        & (center_hashes >= window_max[radius + 1 :])
    )
    row_indices = texts.row_at(peaks)
    is_within_doc = (peaks - radius - 15 >= texts.offsets[row_indices]) & (
        peaks + radius < texts.offsets[row_indices + 1]
    )
    boundaries = np.sort(np.concatenate([peaks[is_within_doc] + 1, texts.offsets]))
    chunk_counts = -(-np.diff(boundaries) // max_chunk_bytes)
    return np.append(
        np.repeat(boundaries[:-1], chunk_counts)
        + max_chunk_bytes * concat_ranges(0, chunk_counts),
        boundaries[-1],
    )


def _chunk_batch(chunk_bytes: int, batch: pa.RecordBatch) -> Columns:
    texts = Ragged.from_binary(batch["text"])
    chunks = Ragged(texts.values, chunk_offsets(texts, chunk_bytes))
    digests = hash_strings(chunks.to_binary())
    row_indices = texts.row_at(chunks.offsets[:-1])
    starts = chunks.offsets[:-1] - texts.offsets[row_indices]
    _, first_indices, inverse = np.unique(
        digests ^ splitmix64(row_indices), return_index=True, return_inverse=True
    )
    return (
        batch["doc_id"].take(row_indices),
        starts,
        chunks.lengths,
        digests.view(np.int64),
        starts[first_indices][inverse],
    )


def split_into_chunks(docs: DataFrame, chunk_bytes: int = 48) -> DataFrame:
    """Return one row per chunk with ``doc_id``, ``start`` and ``length`` in UTF-8 bytes, and ``digest``.

    ``first_start`` is the offset of the digest's first occurrence in the same input row. A null or empty text has no chunks.
    """
    schema = "doc_id long, start int, length int, digest long, first_start int"
    return map_batches(
        docs.select("doc_id", "text"), partial(_chunk_batch, chunk_bytes), schema
    )


def _align_duplicate_chunks(
    chunks_df: DataFrame, context_bytes: int, within_documents: bool
) -> DataFrame:
    """For each run of duplicate chunks, return the source ``excerpt`` to compare with and its aligned byte offset ``at``."""
    first_occurrences_df = chunks_df.groupBy("digest").agg(
        F.min("doc_id").alias("source"),
        min_by("first_start", "doc_id").alias("source_start"),
        count("*").alias("n"),
    )
    duplicates_df = lookup_dimension(
        chunks_df,
        materialize_to_parquet(first_occurrences_df.where("n > 1").drop("n")),
        "digest",
        row_id=["doc_id", "start"],
    )
    runs_df = (
        duplicates_df.where(
            "source < doc_id or source_start < start"
            if within_documents
            else "source < doc_id"
        )
        .groupBy(
            "doc_id",
            "source",
            expr("start - source_start as shift"),
            expr(f"start div {_SEGMENT_BYTES}"),
        )
        .agg(
            expr(f"greatest(0, min(source_start) - {context_bytes}) as first"),
            expr(f"max(source_start + length) + {context_bytes} as last"),
        )
    )
    return runs_df.selectExpr(
        "doc_id", "first + shift as at", "struct(source, first, last) as excerpt"
    )


def _extract_excerpts(batch: pa.RecordBatch) -> Columns:
    texts = Ragged.from_binary(batch["text"])
    requests = batch["wanted"]
    row_indices = requests.value_parent_indices().to_pylist()
    excerpts = requests.flatten()
    bounds = zip(
        row_indices,
        excerpts.field("first").to_pylist(),
        excerpts.field("last").to_pylist(),
        strict=True,
    )
    return excerpts, [texts[row][start:end].tobytes() for row, start, end in bounds]


def _trim_to_word_boundaries(data: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span to the nearest word boundaries, falling back to character boundaries in text without spaces."""

    def find_boundary(positions: range) -> int:
        for pos in positions:
            if (
                pos in (0, len(data))
                or data[pos - 1] in _WHITESPACE
                or pos == end
                and data[end] in _WHITESPACE
            ):
                return pos
        return next(pos for pos in positions if data[pos] & 0xC0 != 0x80)

    start = find_boundary(range(start, start + _MAX_WORD_BYTES))
    return start, find_boundary(range(end, end - _MAX_WORD_BYTES, -1))


def _remove_spans(data: bytes, spans: list[Span], replacement: bytes = b"") -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), None]
    return replacement.join(
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )


def _find_matching_spans(
    data: bytes, sources: list[dict], min_bytes: int
) -> list[Span]:
    """Return the maximal spans in which every window matches one of the sources. Spans may overlap."""
    doc_bytes = np.frombuffer(data, np.uint8)
    is_match_start = np.zeros(len(data), bool)
    for source in sources:
        offset = max(0, source["at"])
        source_bytes = np.frombuffer(source["content"], np.uint8)[
            offset - source["at"] :
        ][: len(doc_bytes) - offset]
        matches = offset + find_true_runs(
            doc_bytes[offset : offset + len(source_bytes)] == source_bytes
        )
        for start, end in matches[matches[:, 1] - matches[:, 0] >= min_bytes].tolist():
            is_match_start[start : end - min_bytes + 1] = True
    return [
        (start, end + min_bytes - 1)
        for start, end in find_true_runs(is_match_start).tolist()
    ]


def _span_interiors(confirmed_spans: list[Span], min_bytes: int) -> list[Span]:
    """Return the interior of each confirmed span: the bytes covered only by windows entirely inside it."""
    margin = min_bytes - 1
    return [
        (start + margin, end - margin)
        for start, end in confirmed_spans
        if end - start > 2 * margin
    ]


def _prune_batch(min_bytes: int, batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    pruned_texts = []
    confirmed_spans = []
    for data, sources in zip(texts, batch["sources"].to_pylist(), strict=True):
        spans = _find_matching_spans(data, sources, min_bytes) if sources else []
        pruned_texts.append(
            data and _remove_spans(data, _span_interiors(spans, min_bytes), _GAP_MARKER)
        )
        confirmed_spans.append(spans)
    return batch["doc_id"], pruned_texts, confirmed_spans


def _prune_duplicate_chunks(
    texts: DataFrame, min_bytes: int, chunk_bytes: int, within_documents: bool
) -> DataFrame:
    """Prune duplicate spans confirmed by chunk matching and list them in ``settled``. Each phase deletes its intermediate tables."""
    spark = texts.sparkSession
    with in_phases(spark):
        with in_phases(spark):
            chunks_df = materialize_to_parquet(split_into_chunks(texts, chunk_bytes))
            alignments_df = materialize_to_parquet(
                _align_duplicate_chunks(
                    chunks_df, max(min_bytes, 5 * chunk_bytes), within_documents
                ),
                keep=True,
            )
        requests_df = alignments_df.selectExpr("excerpt.source as doc_id", "excerpt")
        requests_by_doc_df = (
            requests_df.distinct()
            .groupBy("doc_id")
            .agg(collect_list("excerpt").alias("wanted"))
        )
        source_texts_df, _ = prefilter_by_ids(texts, requests_df)
        schema = "excerpt struct<source:long, first:int, last:int>, content binary"
        with in_phases(spark):
            excerpts_df = materialize_to_parquet(
                map_batches(
                    source_texts_df.join(requests_by_doc_df, "doc_id"),
                    _extract_excerpts,
                    schema,
                )
            )
            aligned_excerpts_df = lookup_dimension(
                alignments_df, excerpts_df, "excerpt", row_id=["doc_id"]
            )
            sources_df = aligned_excerpts_df.groupBy("doc_id").agg(
                collect_list(struct("at", "content")).alias("sources")
            )
            joined_df, sources_col = join_doc_results(
                texts, materialize_to_parquet(sources_df, keep=True)
            )
        joined_df = joined_df.withColumnRenamed(sources_col, "sources")
        schema = f"doc_id long, text binary, settled {_SPANS_TYPE}"
        return materialize_to_parquet(
            map_batches(joined_df, partial(_prune_batch, min_bytes), schema), keep=True
        )


def _merge_duplicate_spans(
    data: bytes, doc_findings: dict, min_bytes: int
) -> list[Span]:
    """Merge the ``settled`` spans of the original text with the ``removed`` spans, remapped from pruned-text offsets."""
    confirmed_spans, residual_spans = (
        [(span["start"], span["end"]) for span in doc_findings[name]]
        for name in ("settled", "removed")
    )
    gaps = np.array(_span_interiors(confirmed_spans, min_bytes), np.int64).reshape(
        -1, 2
    )
    offset_shifts = lengths_to_offsets(gaps[:, 1] - gaps[:, 0] - len(_GAP_MARKER))
    bounds = np.array(residual_spans, np.int64)
    bounds += offset_shifts[np.searchsorted(gaps[:, 0] - offset_shifts[:-1], bounds)]
    is_duplicate = np.zeros(len(data), bool)
    for start, end in confirmed_spans + bounds.tolist():
        is_duplicate[start:end] = True
    spans = [
        _trim_to_word_boundaries(data, start, end)
        for start, end in find_true_runs(is_duplicate).tolist()
    ]
    return [(start, end) for start, end in spans if start < end]


def _remove_duplicate_spans(
    min_bytes: int, texts: pa.Array, findings: pa.Array
) -> Columns:
    deduped_texts, removed_spans = [], []
    for data, doc_findings in zip(
        texts.cast(pa.large_binary()).to_pylist(), findings.to_pylist(), strict=True
    ):
        spans = (
            _merge_duplicate_spans(data, doc_findings, min_bytes)
            if doc_findings
            else []
        )
        deduped_texts.append(data and _remove_spans(data, spans))
        removed_spans.append(spans)
    return pa.array(deduped_texts, pa.binary()).view(pa.string()), removed_spans


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 128,
    chunk_bytes: int = 48,
    within_documents: bool = False,
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller id.

    Adds ``removed``: the ``start`` and exclusive ``end`` of each passage as UTF-8 byte offsets in the input text.
    All exact duplicates of ``min_bytes`` (at least 8) or more are removed at word boundaries, keeping the first
    occurrence. Repeats within a document are kept unless ``within_documents`` is set. Such a repeat is detected
    only if it contains a complete chunk whose first occurrence is in another copy of the same passage.

    First occurrences are found with partial aggregation, and each source excerpt is extracted once no matter
    how many documents reference it. The data collected per document is proportional to its own length.

    Null and empty texts are unchanged. Rows are deduplicated by id. Rows with a null id are kept but excluded
    from matching. Other columns are preserved, except that an existing ``removed`` column is overwritten.
    """
    docs = deduplicate_by_id(docs)
    texts = docs.select(col("doc_id").cast("long"), "text").where("doc_id is not null")
    with in_phases(docs.sparkSession):
        pruned_df = _prune_duplicate_chunks(
            texts, min_bytes, chunk_bytes, within_documents
        )
        matched_df = remove_repeated_bytes(pruned_df, min_bytes).where(
            "size(settled) + size(removed) > 0"
        )
        spans_df = materialize_to_parquet(
            matched_df.selectExpr("doc_id", "struct(settled, removed) as spans"),
            keep=True,
        )
    docs, spans_col = join_doc_results(docs, spans_df)
    output_schema = f"text string, removed {_SPANS_TYPE}"
    return with_batch_columns(
        docs,
        partial(_remove_duplicate_spans, min_bytes),
        output_schema,
        "text",
        spans_col,
    ).drop(spans_col)
