"""Near-duplicate document detection with MinHash LSH, based on the Jaccard similarity of word shingles.

Signatures use one-permutation hashing with optimal densification (Shrivastava, 2017) and are split into
bands. Documents with an identical band fall into the same bucket. Instead of all pairs, each bucket generates
a star graph of candidate edges from its centre to each member. Every edge is verified on the full shingle sets.

A member that does not match the centre may still match another member. In buckets that still span several
components, each member outside the largest one (a "stray" in column names) is also used as a centre, so the
result equals an all-pairs comparison within every bucket. Comparisons run in tiles of bounded size, which emit
only spanning edges. In buckets with many strays, such as those caused by a shared template, a filter on
shingle counts prunes most of them first.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    max_by,
    when,
    xxhash64,
)

from martloom.llm.components import connected_components
from martloom.llm.corpus import deduplicate_by_id, split_by_ids, select_unique_texts
from martloom.llm.ragged import (
    Ragged,
    hash_strings,
    lengths_to_offsets,
    run_starts,
    splitmix64,
    split_words,
)
from martloom.llm.tasks import Columns, in_phases, map_batches, map_groups
from martloom.operators.lookup import lookup_dimension
from martloom.sources.scratch import materialize_to_parquet

# Per-document overhead added to the shingle count, which limits the number of very short documents in a tile.
_ROW_WEIGHT = 64


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields a single shingle, and a text without words yields none.
    """
    words, vocabulary = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles do not cross document boundaries.
    padded = np.insert(
        hash_strings(vocabulary)[words.values],
        np.repeat(words.offsets[1:], shingle_words),
        0,
    )
    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for position in range(shingle_words):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[position : position + len(hashes)]
    hashes = splitmix64(hashes)
    starts = words.offsets[:-1] + shingle_words * np.arange(len(words))
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    sorted_hashes = (
        np.sort(hashes[start:end])
        for start, end in zip(starts, starts + counts, strict=True)
    )
    return Ragged.of(
        [shingles[run_starts(shingles)] for shingles in sorted_hashes], np.uint64
    )


@cache
def _probe_times(bins: int) -> np.ndarray:
    """Return a matrix whose ``[source, bin]`` entry is the source's position in the bin's random probe sequence."""
    random_keys = splitmix64(np.arange(1, bins * bins + 1)).reshape(bins, bins)
    return random_keys.argsort(axis=0).astype(np.min_scalar_type(bins))


def compute_signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Return the MinHash signature of sorted shingle hashes: the minimum in each of ``bins`` equal-width ranges.

    An empty bin copies the first non-empty bin in its probe sequence, which is the same for all documents.
    """
    bin_ids = (shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    bin_starts = run_starts(bin_ids)
    non_empty_bins = bin_ids[bin_starts].astype(np.int64)
    sources = _probe_times(bins)[non_empty_bins].argmin(axis=0)
    sources[non_empty_bins] = np.arange(len(non_empty_bins))
    return shingles[bin_starts[sources]]


@dataclass(frozen=True)
class MinHash:
    """The similarity threshold, LSH parameters and batch functions for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``, or about
    5e-6 at s = 0.8 with the defaults. A tile holds about twice ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 40
    band_rows: int = 6
    block_shingles: int = 200_000

    @property
    def threshold(self) -> Fraction:
        """The similarity threshold as a fraction, to avoid floating-point error for pairs exactly at the threshold."""
        return Fraction(self.similarity).limit_denominator(10**6)

    def shingles(self, batch: pa.RecordBatch) -> Columns:
        """Return one row per document and distinct shingle."""
        shingle_sets = compute_shingle_sets(batch["text"], self.shingle_words)
        return (
            batch["doc_id"].take(shingle_sets.owners),
            batch["component"].take(shingle_sets.owners),
            shingle_sets.values.view(np.int64),
        )

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        """Return the size, digest and LSH buckets of each document's shingle set."""
        shingle_sets = compute_shingle_sets(batch["text"], self.shingle_words)
        signatures = [
            compute_signature(shingles, self.bands * self.band_rows)
            for shingles in shingle_sets
            if len(shingles)
        ]
        buckets = np.arange(self.bands, dtype=np.uint64)
        for band_row in (
            np.array(signatures, np.uint64)
            .reshape(-1, self.band_rows, self.bands)
            .swapaxes(0, 1)
        ):
            buckets = splitmix64(buckets + band_row)
        buckets = Ragged(
            buckets.ravel().view(np.int64),
            lengths_to_offsets(self.bands * (shingle_sets.lengths > 0)),
        )
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        return batch["doc_id"], shingle_sets.lengths, digests, buckets.to_lists()

    def confirm(self, tile: pa.RecordBatch) -> Columns:
        """Compare each centre in a tile with members of other components and return the edges that merge components."""
        shingle_sets = compute_shingle_sets(tile["text"], self.shingle_words)
        component_ids = tile["component"].to_numpy().copy()
        is_centre, is_member = (
            tile[role].to_numpy(zero_copy_only=False)
            for role in ("is_centre", "is_member")
        )
        threshold = self.threshold
        sizes = shingle_sets.lengths
        _, shingle_ids, doc_freqs = np.unique(
            shingle_sets.values, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        shared_shingles = Ragged(
            shingle_ids[is_shared], lengths_to_offsets(is_shared)[shingle_sets.offsets]
        )
        # A document with too many unshared shingles cannot reach the threshold with any other in this tile.
        can_match = (
            shared_shingles.lengths * threshold.denominator
            >= sizes * threshold.numerator
        )
        members = np.flatnonzero(is_member & can_match)
        member_shingles = shared_shingles.take(members)
        edges = []
        for centre in np.flatnonzero(is_centre & can_match):
            in_other_component = component_ids[members] != component_ids[centre]
            if in_other_component.any():
                in_centre = np.zeros(len(doc_freqs), np.int32)
                in_centre[shared_shingles[centre]] = 1
                overlap = np.add.reduceat(
                    in_centre[member_shingles.values],
                    member_shingles.offsets[:-1],
                    dtype=np.int64,
                )
                is_similar = (
                    overlap * threshold.denominator
                    >= (sizes[members] + sizes[centre] - overlap) * threshold.numerator
                )
                matched_components = np.unique(
                    component_ids[members[in_other_component & is_similar]]
                )
                edges += [
                    (component_ids[centre], other) for other in matched_components
                ]
                component_ids[np.isin(component_ids, matched_components)] = (
                    component_ids[centre]
                )
        return np.array(edges, np.int64).reshape(-1, 2).T

    def blocks(self, weight_expr: str) -> Column:
        return ceil(expr(weight_expr) / self.block_shingles)


def _assign_buckets(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per bucket and non-centre member.

    The centre is the member with the most exact duplicates, since it is the most likely original.
    """
    members = shingle_sets.selectExpr(
        "doc_id", "weight", "copies", "explode(buckets) as bucket"
    )
    buckets = members.groupBy("bucket").agg(
        max_by("doc_id", expr("copies - pmod(doc_id, 4294967296) / 4294967296D")).alias(
            "centre"
        ),
        count("*").alias("size"),
        minhash.blocks("sum(weight)").alias("blocks"),
    )
    memberships = lookup_dimension(
        members.drop("copies"),
        materialize_to_parquet(buckets.where("size > 1")),
        "bucket",
        row_id=["doc_id"],
    )
    return memberships.where("centre != doc_id")


def _build_star_blocks(memberships: DataFrame) -> DataFrame:
    """Build tiles that pair each centre with a block of its members, deduplicating candidate edges across bands."""
    edges = memberships.groupBy("centre", "doc_id").agg(F.max("blocks").alias("blocks"))
    tiled_edges = edges.selectExpr(
        "*", "xxhash64(centre, blocks, pmod(xxhash64(doc_id), blocks)) as tile"
    )
    endpoints = tiled_edges.selectExpr(
        "tile", "stack(2, centre, true, doc_id, false) as (doc_id, is_centre)"
    ).distinct()
    return endpoints.selectExpr(
        "*", "not is_centre as is_member", "doc_id as component"
    )


def _find_multi_component_buckets(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return buckets with multiple components, with the ``largest`` component and block counts for it and the rest."""
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"), bit_xor(xxhash64("doc_id")).alias("roster")
    )
    # When the other components are small they are cheap to replicate, so split the largest across more tasks.
    max_block_size = minhash.block_shingles
    main_block_size = expr(
        f"least({max_block_size}, greatest({max_block_size} / 8, 2 * (sum(weight) - max(weight))))"
    )
    buckets = component_stats.groupBy("bucket").agg(
        max_by("component", "weight").alias("largest"),
        minhash.blocks("sum(weight) - max(weight)").alias("stray_blocks"),
        ceil(F.max("weight") / main_block_size).alias("main_blocks"),
        bit_xor("roster").alias("roster"),
    )
    # Different bands often produce identical buckets, so deduplicate on the membership hash.
    return materialize_to_parquet(
        buckets.where("stray_blocks > 0").dropDuplicates(["roster"])
    )


def _prune_unlinkable_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Filter out, in linear time, members that cannot match any other component in their bucket.

    Uses an upper bound on Jaccard similarity. A shingle exclusive to one component is never in a cross-component
    intersection but still counts toward the union. So do the other document's exclusive shingles, whose
    count is at least the bucket minimum.
    """
    texts = candidates.join(members.select("doc_id", "component").distinct(), "doc_id")
    shingles = materialize_to_parquet(
        map_batches(
            texts, minhash.shingles, "doc_id long, component long, shingle long"
        )
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) as is_shared")
    )
    flagged_shingles = lookup_dimension(
        shingles,
        materialize_to_parquet(shingle_flags.where("is_shared")),
        "shingle",
        row_id=["doc_id"],
    )
    counts = flagged_shingles.groupBy("doc_id").agg(
        expr("count(is_shared) shared"), expr("count_if(is_shared is null) own")
    )
    member_counts = materialize_to_parquet(members.join(counts, "doc_id"))
    bucket_minimums = materialize_to_parquet(
        member_counts.groupBy("bucket").agg(F.min("own").alias("fewest"))
    )
    can_match = f"shared * {minhash.threshold.denominator} >= (shared + own + fewest) * {minhash.threshold.numerator}"
    return (
        lookup_dimension(member_counts, bucket_minimums, "bucket", row_id=["doc_id"])
        .where(can_match)
        .select(members.columns)
    )


def _build_cross_component_blocks(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build the comparison tiles for buckets with multiple components.

    Each block of members outside the largest component is paired with every later such block and with
    every block of the largest component.
    """
    split_buckets = _find_multi_component_buckets(members, minhash)
    if not split_buckets.where("stray_blocks > 1").isEmpty():
        members_with_stats = lookup_dimension(
            members, split_buckets, "bucket", row_id=["doc_id"]
        )
        single_block, multi_block = (
            members_with_stats.where(f"stray_blocks {condition}").select(
                members.columns
            )
            for condition in ("= 1", "> 1")
        )
        members = materialize_to_parquet(
            single_block.union(
                _prune_unlinkable_members(
                    materialize_to_parquet(multi_block), candidates, minhash
                )
            )
        )
        split_buckets = _find_multi_component_buckets(members, minhash)
    assignments = lookup_dimension(
        members, split_buckets, "bucket", row_id=["doc_id"]
    ).where("largest is not null")
    assignments = assignments.withColumn(
        "block",
        expr(
            "if(component = largest, stray_blocks + pmod(xxhash64(doc_id), main_blocks),"
            " pmod(xxhash64(doc_id), stray_blocks))"
        ),
    )
    partner_blocks = expr(
        "explode(sequence(0, stray_blocks - 1 + if(component = largest, 0, main_blocks)))"
    )
    return (
        assignments.withColumn("partner", partner_blocks)
        .where("partner != block")
        .selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) as tile",
            "doc_id",
            "block < partner as is_centre",
            # Documents in the same block are compared with each other in the tile shared with the next block.
            "partner <= block + 1 as is_member",
            "component",
        )
    )


def _with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    labelled = lookup_dimension(
        df, components.withColumnRenamed("node", node_col), node_col
    )
    return labelled.withColumn("component", coalesce("component", node_col))


def _find_components(
    texts: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the connected components of the distinct shingle sets, each represented by its smallest ``doc_id``."""
    memberships = materialize_to_parquet(_assign_buckets(shingle_sets, minhash))
    star_tiles = materialize_to_parquet(_build_star_blocks(memberships))
    candidates = materialize_to_parquet(split_by_ids(texts, star_tiles)[0])

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        tiles_with_text = lookup_dimension(tiles, candidates, "doc_id", row_id=["tile"])
        return materialize_to_parquet(
            map_groups(
                tiles_with_text, ["tile"], minhash.confirm, "node long, component long"
            )
        )

    components = connected_components(verify_candidates(star_tiles))
    non_centres = memberships.where("size > 2").select("bucket", "doc_id", "weight")
    extra_edges = verify_candidates(
        _build_cross_component_blocks(
            materialize_to_parquet(_with_component(non_centres, components, "doc_id")),
            candidates,
            minhash,
        )
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges))
    )


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``
    (whether the document has that id).

    Documents with identical shingle sets are first collapsed by a partial aggregate, so any number of exact
    duplicates produces one candidate. Buckets are compared in blocks and are never truncated.

    A null text or a text without words matches nothing. Rows are deduplicated by id. Rows with a null
    id match nothing and are kept, with a null component. Other columns are ignored.
    """
    with in_phases(docs.sparkSession):
        texts = select_unique_texts(docs)
        sketch_schema = (
            "doc_id long, n_shingles long, digest binary, buckets array<long>"
        )
        sketches = materialize_to_parquet(
            map_batches(texts, minhash.sketch, sketch_schema)
        )
        can_match = expr("n_shingles > 0 and doc_id is not null")
        shingle_sets = sketches.where(can_match).groupBy("digest")
        shingle_sets = materialize_to_parquet(
            shingle_sets.agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                (first("n_shingles") + _ROW_WEIGHT).alias("weight"),
                first("buckets").alias("buckets"),
            )
        )
        labels = _with_component(
            shingle_sets.select("digest", "doc_id"),
            _find_components(texts, shingle_sets, minhash),
            "doc_id",
        )
        labelled = lookup_dimension(
            sketches.drop("buckets"), labels.drop("doc_id"), "digest", row_id=["doc_id"]
        )
        component = when(can_match, col("component")).otherwise(col("doc_id"))
        groups = labelled.select(
            "doc_id", "n_shingles", component.alias("component_id")
        )
        return materialize_to_parquet(
            groups.withColumn("kept", expr("doc_id <=> component_id")), keep=True
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as ``kept``, one per id, with all their columns."""
    docs = deduplicate_by_id(docs)
    _, deduplicated = split_by_ids(
        docs, find_near_duplicate_groups(docs, minhash).where("not kept")
    )
    return deduplicated
