"""Exact substring deduplication across documents, using a distributed suffix array.

A window is the first ``length`` bytes of a suffix, and its anchor (minimizer) is the minimum hash of the
short n-grams inside it. Equal windows have equal anchors, so the suffix array can be sharded by anchor without
losing matches. Adjacent suffixes usually share an anchor and are shuffled together as one piece of text.

1. Shuffle only the anchors. An anchor unique to one document cannot match, so its suffixes are never shuffled.
2. Shuffle the remaining pieces to their shard. Each shard sorts its suffixes with the difference-cover
   algorithm and compares adjacent prefixes to find the earliest document containing each window.
3. Join the duplicate windows back to the later documents as spans and remove them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from martloom.llm.corpus import deduplicate_by_id, shard_count, join_doc_results
from martloom.llm.difference_cover import build_suffix_array
from martloom.llm.ragged import (
    Ragged,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
    sliding_extreme,
)
from martloom.llm.tasks import (
    Columns,
    in_phases,
    map_batches,
    map_groups,
    with_batch_columns,
)
from martloom.operators.skew import target_parallelism
from martloom.sources.scratch import materialize_to_parquet

_SHARD_BYTES = 4 * 2**20
# Hash and sort in slices that fit in the CPU cache.
_WINDOWS_PER_SLICE = 2**15
_BYTES_PER_SORT = 2**16
_HOT_ANCHOR_SAMPLE_HITS = 32
# A hot anchor must account for at least 1/N of the pieces, which caps the number of hot anchors at N.
_MAX_HOT_ANCHORS = 2**20

# A run of ``count`` windows from byte ``start`` of a document. ``at`` is its byte offset in the current batch.
_PIECE_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("count", "<u2"),
        ("anchor", "<u8"),
        ("at", "<i8"),
    ]
)
_SHUFFLED_PIECE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("count", "<u2"), ("lane", "u1")]
)
# Buckets (the ``lane`` field) subdivide a shard by anchor. One extra bucket holds known duplicates, sent without text.
_NUM_BUCKETS = 255


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    gram_size = max(8, 2 * length // 5)
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    num_grams = len(data) - gram_size + 1
    hashes = np.full(num_grams, length, np.uint64)
    for offset in (*range(0, gram_size - 8, 8), gram_size - 8):
        hashes += blocks[offset : offset + num_grams]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return sliding_extreme(np.minimum, hashes, length - gram_size + 1)


def _pieces(batch: pa.RecordBatch, length: int) -> tuple[Ragged, np.ndarray]:
    """Return the batch's text bytes and its runs of windows sharing an anchor. Windows never span documents."""
    text = Ragged.from_binary(batch["text"])
    window_counts = np.maximum(text.lengths - length + 1, 0)
    is_window_start = np.repeat(
        np.tile([True, False], len(text)),
        np.column_stack([window_counts, text.lengths - window_counts]).ravel(),
    )
    chunks = [np.empty(0, _PIECE_DTYPE)]
    for slice_start in range(0, len(text.values) - length + 1, _WINDOWS_PER_SLICE):
        anchors = _window_anchors(
            text.values[slice_start : slice_start + _WINDOWS_PER_SLICE + length - 1],
            length,
        )
        anchors |= np.uint64(1)
        anchors[~is_window_start[slice_start : slice_start + len(anchors)]] = 0
        run_offsets = run_starts(anchors)
        runs = np.empty(len(run_offsets), _PIECE_DTYPE)
        runs["at"], runs["anchor"] = slice_start + run_offsets, anchors[run_offsets]
        runs["count"] = np.diff(run_offsets, append=len(anchors))
        chunks.append(runs.compress(runs["anchor"] != 0))
    pieces = np.concatenate(chunks)
    rows = text.row_at(pieces["at"])
    pieces["doc_id"], pieces["start"] = (
        batch["doc_id"].to_numpy()[rows],
        pieces["at"] - text.offsets[rows],
    )
    pieces["anchor"] = splitmix64(pieces["anchor"])
    return text, pieces


def _anchor_tags(pieces: np.ndarray) -> np.ndarray:
    """Return a 32-bit tag identifying each anchor within its shard. A collision only shuffles an extra piece."""
    return (pieces["anchor"] >> np.uint64(32)).astype(np.int32)


def _group_by_shard(
    pieces: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort the pieces by shard, the distinct shard ids, and the group offsets."""
    shard_ids = (pieces["anchor"] % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    group_starts = run_starts(shard_ids[order])
    return order, shard_ids[order[group_starts]], np.append(group_starts, len(order))


def _deduplicate_contents(
    contents: Ragged, doc_ids: np.ndarray
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the distinct contents, each row's index into them, and the minimum document id for each content."""
    encoded = contents.to_binary().dictionary_encode()
    content_indices = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_indices, np.ascontiguousarray(doc_ids))
    return Ragged.from_binary(encoded.dictionary), content_indices, min_doc_ids


def _count_anchors(length: int, batch: pa.RecordBatch) -> Columns:
    _, pieces = _pieces(batch, length)
    _, first_per_document = np.unique(
        pieces["anchor"] ^ splitmix64(pieces["doc_id"]), return_index=True
    )
    return np.unique(
        pieces["anchor"][first_per_document].view(np.int64), return_counts=True
    )


def _find_hot_anchors(texts: DataFrame, length: int, hot_documents: int) -> np.ndarray:
    """Estimate from a sample which anchors occur in at least ``hot_documents`` documents. Affects only partitioning."""
    fraction = min(1.0, _HOT_ANCHOR_SAMPLE_HITS / hot_documents)
    batch_counts = map_batches(
        texts.sample(fraction, seed=0),
        partial(_count_anchors, length),
        "anchor long, count long",
    )
    counts = materialize_to_parquet(
        batch_counts.groupBy("anchor").agg(F.sum("count").alias("count"))
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot_anchors = counts.where(
        col("count") >= max(fraction * hot_documents, total / _MAX_HOT_ANCHORS)
    )
    return hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64)


@dataclass(frozen=True)
class _ShardPartitioner:
    """Partitions anchors, and later pieces, by shard, emitting one packed row per batch and shard."""

    length: int
    shards: int
    hot: np.ndarray

    def anchors(self, batch: pa.RecordBatch) -> Columns:
        """Partition the batch's anchors by shard, skipping hot anchors, which are already known to be shared."""
        _, pieces = _pieces(batch, self.length)
        pieces = pieces.compress(~np.isin(pieces["anchor"], self.hot))
        order, shard_ids, offsets = _group_by_shard(pieces, self.shards)
        return shard_ids, *(
            Ragged(column[order], offsets).to_binary()
            for column in (_anchor_tags(pieces), pieces["doc_id"])
        )

    def pieces(self, batch: pa.RecordBatch) -> Columns:
        """Partition shared pieces by shard. Suffixes of a hot anchor are routed individually by full-window hash.

        Among equal pieces in a batch, only those of the earliest document include their text. The rest are
        known duplicates and can go to any shard, so each batch sends a shard only one copy of a common passage.
        """
        text, pieces = _pieces(batch, self.length)
        shared_tags = Ragged.from_lists(batch["tags"])
        is_shared = np.isin(
            (text.row_at(pieces["at"]) << 32) + _anchor_tags(pieces),
            (shared_tags.owners << 32) + shared_tags.values,
        )
        is_hot = np.isin(pieces["anchor"], self.hot)
        pieces = pieces.compress(is_shared | is_hot)
        is_hot = is_hot[is_shared | is_hot]
        contents, is_duplicate = self._contents(text, pieces)

        is_split = is_hot & ~is_duplicate
        windows = np.repeat(pieces[is_split], pieces["count"][is_split])
        window_offsets = concat_ranges(0, pieces["count"][is_split])
        windows["at"], windows["start"], windows["count"] = (
            windows["at"] + window_offsets,
            windows["start"] + window_offsets,
            1,
        )
        window_contents, is_duplicate_window = self._contents(text, windows)
        windows["anchor"] = hash_strings(window_contents)

        pieces = np.concatenate([pieces.compress(~is_split), windows])
        contents = pa.concat_arrays([contents.filter(~is_split), window_contents])
        is_duplicate = np.concatenate([is_duplicate[~is_split], is_duplicate_window])
        pieces["anchor"][is_duplicate] = splitmix64(pieces["doc_id"][is_duplicate])
        order, shard_ids, offsets = _group_by_shard(pieces, self.shards)
        records = np.empty(len(pieces), _SHUFFLED_PIECE_DTYPE)
        records[["doc_id", "start", "count"]] = pieces[["doc_id", "start", "count"]]
        records["lane"] = np.where(
            is_duplicate, _NUM_BUCKETS, _anchor_tags(pieces) % _NUM_BUCKETS
        )
        payload = Ragged.from_binary(
            contents.take(pa.array(order, mask=is_duplicate[order]))
        )
        by_shard = Ragged(records.take(order), offsets), Ragged(
            payload.values, payload.offsets[offsets]
        )
        return shard_ids, *(rows.to_binary() for rows in by_shard)

    def _contents(
        self, text: Ragged, pieces: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each piece's bytes and whether it duplicates a piece of an earlier document in the batch."""
        sizes = pieces["count"].astype(np.int64) + self.length - 1
        chunks = [
            text.values.take(concat_ranges(pieces["at"][indices], sizes[indices]))
            for indices in np.array_split(
                np.arange(len(pieces)), 1 + sizes.sum() // _BYTES_PER_SORT
            )
        ]
        contents = Ragged(Ragged.of(chunks, np.uint8).values, lengths_to_offsets(sizes))
        _, content_indices, min_doc_ids = _deduplicate_contents(
            contents, pieces["doc_id"]
        )
        return contents.to_binary(), min_doc_ids[content_indices] < pieces["doc_id"]


def _find_shared_anchors(shard: pa.RecordBatch) -> Columns:
    """Return the document id and tag of each anchor in the shard that occurs in more than one document."""
    tags = Ragged.from_binary(shard["tags"], np.int32).values
    order = np.sort((tags.astype(np.int64) << 32) + np.arange(len(tags))) & 0xFFFFFFFF
    tags = tags[order]
    doc_ids = Ragged.from_binary(shard["doc_ids"], np.int64).values[order]
    group_starts = run_starts(tags)
    has_multiple_docs = np.minimum.reduceat(
        doc_ids, group_starts
    ) < np.maximum.reduceat(doc_ids, group_starts)
    is_shared = np.repeat(has_multiple_docs, np.diff(group_starts, append=len(tags)))
    return doc_ids[is_shared], tags[is_shared]


def _min_doc_id_per_window(
    contents: Ragged, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each byte that starts a window, return the minimum document id among pieces containing an equal window."""
    is_window_start = np.zeros(len(contents.values), bool)
    is_window_start[
        concat_ranges(contents.offsets[:-1], contents.lengths - length + 1)
    ] = True
    suffixes = build_suffix_array(contents.values.astype(np.int16) + 1, length)
    suffixes = suffixes.compress(is_window_start[suffixes])
    prefixes = sliding_window_view(contents.values, length)[suffixes]
    group_starts = run_starts(prefixes.view(f"S{length}").ravel())
    min_doc_ids = np.repeat(doc_ids, contents.lengths)
    group_min_ids = np.minimum.reduceat(min_doc_ids[suffixes], group_starts)
    min_doc_ids[suffixes] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(suffixes))
    )
    return min_doc_ids


def _find_duplicate_windows(
    pieces: np.ndarray, contents: Ragged, length: int
) -> Iterator[np.ndarray]:
    """Yield the runs of windows that also occur in an earlier document. Pieces are deduplicated before sorting."""
    distinct, content_indices, min_doc_ids = _deduplicate_contents(
        contents, pieces["doc_id"]
    )
    is_duplicate = min_doc_ids[content_indices] < pieces["doc_id"]
    yield pieces.compress(is_duplicate)
    pieces = pieces.compress(~is_duplicate)
    content_indices = content_indices[~is_duplicate]
    piece_indices = np.repeat(np.arange(len(pieces)), pieces["count"])
    window_offsets = concat_ranges(0, pieces["count"])
    window_min_ids = _min_doc_id_per_window(distinct, min_doc_ids, length)[
        distinct.offsets[content_indices][piece_indices] + window_offsets
    ]
    duplicates = np.flatnonzero(window_min_ids < pieces["doc_id"][piece_indices])
    run_offsets = run_starts(
        duplicates + piece_indices[duplicates] - np.arange(len(duplicates))
    )
    runs = pieces.take(piece_indices[duplicates[run_offsets]])
    runs["start"] += window_offsets[duplicates[run_offsets]]
    runs["count"] = np.diff(run_offsets, append=len(duplicates))
    yield runs


def _find_shard_duplicates(length: int, shard: pa.RecordBatch) -> Columns:
    """Return the spans to remove. Equal windows share a bucket, so the shard is sorted a few buckets at a time."""
    pieces = Ragged.from_binary(shard["pieces"], _SHUFFLED_PIECE_DTYPE).values
    duplicates = [pieces.compress(pieces["lane"] == _NUM_BUCKETS)]
    pieces = pieces.compress(pieces["lane"] < _NUM_BUCKETS)
    sizes = pieces["count"].astype(np.int64) + length - 1
    contents = Ragged(
        Ragged.from_binary(shard["contents"]).values, lengths_to_offsets(sizes)
    ).to_binary()
    sort_groups = pieces["lane"] % min(
        _NUM_BUCKETS, 1 + int(sizes.sum()) // _BYTES_PER_SORT
    )
    for group in np.unique(sort_groups):
        rows = np.flatnonzero(sort_groups == group)
        duplicates += _find_duplicate_windows(
            pieces.take(rows), Ragged.from_binary(contents.take(rows)), length
        )
    runs = np.concatenate(duplicates)
    starts = runs["start"].astype(np.int64)
    return runs["doc_id"].copy(), (starts << 32) + starts + runs["count"] + length - 1


def _remove_duplicate_spans(texts: pa.Array, findings: pa.Array) -> Columns:
    """Merge each document's spans (start and end packed into one integer) and remove them from its text."""
    text = Ragged.from_binary(texts)
    packed_spans = Ragged.from_lists(findings)
    # Pad each document by one position so that spans of adjacent documents do not merge.
    padded_offsets = text.offsets + np.arange(len(text) + 1)
    shift = np.repeat(padded_offsets[:-1], packed_spans.lengths)
    starts = np.sort(shift + (packed_spans.values >> 32))
    ends = np.sort(shift + (packed_spans.values & 0xFFFFFFFF))
    is_gap = np.append(starts, np.iinfo(np.int64).max) > np.insert(ends, 0, -1)
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    rows = np.searchsorted(padded_offsets, starts, "right") - 1

    boundaries = np.column_stack([starts - rows, ends - rows]).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(text.values)),
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    kept_bytes = Ragged(
        text.values[keep_mask],
        text.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    return (
        pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        kept_bytes.to_binary(),
    )


def _aggregate_per_document(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate by ``doc_id``, skipping map-side aggregation because each task has few rows per document."""
    return df.repartition("doc_id").groupBy("doc_id").agg(agg_expr)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, hot_documents: int = 10_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte window that also occurs in a document with a smaller id.

    Adds ``removed``, the maximal removed spans as byte offsets ``start`` and ``end`` (exclusive), and
    ``kept_bytes``, the remaining text, which is binary because a span may split a character. The result is
    exact: hashes only partition suffixes, and matches compare bytes. Duplicates within one document are kept.

    To limit skew, suffixes of an anchor found in at least ``hot_documents`` documents are spread over all
    shards. The data aggregated per document is proportional to that document's length.

    Null text is treated as empty. Rows are deduplicated by id. Rows with a null id are kept but never
    compared. Other columns are preserved unless they share a name with one of the two output columns.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    texts = docs.select(col("doc_id").cast("long"), "text").where("doc_id is not null")
    with in_phases(spark):
        num_shards = max(
            shard_count(texts, _SHARD_BYTES), 2 * target_parallelism(spark)
        )
        partitioner = _ShardPartitioner(
            length, num_shards, _find_hot_anchors(texts, length, hot_documents)
        )
        anchors = map_batches(
            texts, partitioner.anchors, "shard long, tags binary, doc_ids binary"
        )
        shared_anchors = map_groups(
            anchors, ["shard"], _find_shared_anchors, "doc_id long, tag int"
        )
        tags = materialize_to_parquet(
            _aggregate_per_document(shared_anchors, collect_list("tag").alias("tags"))
        )
        tagged, result_col = join_doc_results(texts, tags)
        tagged = tagged.withColumnRenamed(result_col, "tags")
        pieces = map_batches(
            tagged, partitioner.pieces, "shard long, pieces binary, contents binary"
        )
        spans = map_groups(
            pieces,
            ["shard"],
            partial(_find_shard_duplicates, length),
            "doc_id long, span long",
        )
        spans = materialize_to_parquet(
            _aggregate_per_document(spans, collect_list("span").alias("spans")),
            keep=True,
        )
    docs, result_col = join_doc_results(docs, spans)
    output_schema = "removed array<struct<start:long, end:long>>, kept_bytes binary"
    return with_batch_columns(
        docs, _remove_duplicate_spans, output_schema, "text", result_col
    ).drop(result_col)
