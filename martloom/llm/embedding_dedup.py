"""Near-duplicate embedding detection with one-bit quantization (RaBitQ: Gao and Long, 2024).

A vector's code is its sign bits after a random rotation. It is stored with a correction factor, the cosine
between the vector and its code. The inner product of a code with another vector, divided by that
factor, is an unbiased estimate of their cosine similarity, and the factor also bounds the error. Only
pairs whose upper bound reaches the threshold are computed exactly, in double precision.

Vectors with the same label are compared in tiles (pairs of blocks). To avoid quadratic work, a label with
many blocks is first partitioned into cells (buckets) by random-hyperplane LSH, using several hash tables.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    first,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from martloom.llm.components import connected_components, find_local_roots
from martloom.llm.corpus import deduplicate_by_id
from martloom.llm.ragged import Ragged
from martloom.llm.tasks import Columns, in_phases, map_groups, with_batch_columns
from martloom.operators.lookup import lookup_dimension
from martloom.sources.scratch import materialize_to_parquet

# Allows for rounding error, since estimates are computed in single precision.
_ROUNDING_TOLERANCE = 1e-3
_VALUES_PER_STEP = 2**20
_IS_VALID_EMBEDDING = (
    "vec_id is not null and label is not null and exists(embedding, x -> x != 0)"
    " and forall(embedding, x -> x is not null and abs(x) < double('inf'))"
)


@cache
def _random_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random orthogonal matrix."""
    q, r = np.linalg.qr(
        np.random.default_rng([seed, dimensions]).standard_normal(
            (dimensions, dimensions)
        )
    )
    return q * np.sign(np.diag(r))


def _to_scaled_matrix(vectors: Ragged) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two so that squaring cannot overflow."""
    matrix = vectors.values.astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_and_rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Normalize the vectors to unit length and apply the random rotation for ``seed``."""
    return (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        @ _random_rotation_matrix(vectors.shape[1], seed)
    )


def quantize(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and the correction factor of each rotated unit vector."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(
        rotated.shape[1]
    )


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Return unbiased cosine estimates, where ``[i, j]`` compares quantized vector ``i`` with rotated unit vector ``j``."""
    dimensions = rotated.shape[1]
    signs = 2.0 * np.unpackbits(codes, axis=1, count=dimensions) - 1
    return (signs / (factors[:, None] * math.sqrt(dimensions))).astype(
        np.float32
    ) @ rotated.T.astype(np.float32)


@dataclass(frozen=True)
class CosineSearch:
    """Cosine similarity search with a configurable match threshold and recall.

    The error bound on an estimate is ``confidence`` standard deviations. Up to ``confidence ** 2 + 1`` dimensions
    that covers every possible error; above that, the default misses about one match in 10**14. ``miss_rate``
    is the maximum probability that a pair exactly at the threshold shares no LSH cell, for any label size.
    """

    similarity: float = 0.98
    confidence: float = 8.0
    miss_rate: float = 1e-9
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.similarity < 1:
            raise ValueError("The similarity must lie between 0 and 1")

    def error_bounds(self, factors: np.ndarray, dimensions: int) -> np.ndarray:
        """Return how much each code can underestimate the cosine of a pair at or above the threshold."""
        error_scale = min(1.0, self.confidence / math.sqrt(max(1, dimensions - 1)))
        return (
            math.sqrt(1 - self.similarity**2)
            * np.sqrt(np.maximum(0, 1 - factors**2))
            / factors
            * error_scale
        )

    def cell_plan(self, num_rows: int) -> tuple[int, int]:
        """Return a label's hyperplanes per hash table and number of tables, or ``(0, 1)`` if one cell is cheaper."""
        num_planes = max(1, math.ceil(math.log2(num_rows / self.block_rows)))
        collision_probability = (1 - math.acos(self.similarity) / math.pi) ** num_planes
        num_tables = math.ceil(
            math.log(self.miss_rate) / math.log1p(-collision_probability)
        )
        return (
            (num_planes, num_tables)
            if num_tables < num_rows / self.block_rows
            else (0, 1)
        )

    def encode(self, embeddings: pa.Array, label_counts: pa.Array) -> Columns:
        """Return each vector's code, its correction factor and its cell in each hash table."""
        vectors = Ragged.from_lists(embeddings)
        label_sizes = label_counts.to_numpy()
        codes = [b""] * len(vectors)
        factors = np.zeros(len(vectors))
        cells = [None] * len(vectors)
        for dimensions, label_size in set(
            zip(vectors.lengths.tolist(), label_sizes.tolist(), strict=True)
        ):
            rows = np.flatnonzero(
                (vectors.lengths == dimensions) & (label_sizes == label_size)
            )
            rotated = normalize_and_rotate(
                _to_scaled_matrix(vectors.take(rows)), self.seed
            )
            sign_bits, factors[rows] = quantize(rotated)
            num_planes, num_tables = self.cell_plan(label_size)
            normals = np.random.default_rng([self.seed, dimensions, 1]).standard_normal(
                (dimensions, num_tables * num_planes)
            )
            hash_bits = (rotated @ normals > 0).reshape(
                len(rows), num_tables, num_planes
            )
            for row, code, row_cells in zip(
                rows, sign_bits, hash_bits @ (1 << np.arange(num_planes)), strict=True
            ):
                codes[row], cells[row] = code.tobytes(), row_cells
        return codes, factors, Ragged.of(cells, np.int64).to_lists()

    def _candidates(
        self, tile: pa.RecordBatch, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct row pairs whose similarity upper bound reaches the threshold."""
        block = tile["block"].to_numpy()
        partner = tile["partner"].to_numpy()
        left = np.flatnonzero(block <= partner)
        right = np.flatnonzero(block >= partner)
        codes = Ragged.from_binary(tile["code"]).values.reshape(len(vectors), -1)[left]
        factors = tile["factor"].to_numpy()[left]
        thresholds = (
            self.similarity
            - self.error_bounds(factors, vectors.shape[1])
            - _ROUNDING_TOLERANCE
        )
        is_candidate = (
            estimate_cosines(
                codes, factors, normalize_and_rotate(vectors[right], self.seed)
            )
            >= thresholds[:, None]
        )
        left_indices, right_indices = np.nonzero(
            np.triu(is_candidate, 1) if block[0] == partner[0] else is_candidate
        )
        return left[left_indices], right[right_indices]

    def compare(self, tile: pa.RecordBatch) -> Columns:
        """Return the id, match count and tile-local component root of each vector with matches in a tile.

        A pair that shares a cell in several hash tables is counted only in the first.
        """
        vectors = _to_scaled_matrix(Ragged.from_lists(tile["embedding"]))
        ids = tile["vec_id"]
        copies = tile["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        num_vectors = len(vectors)
        earlier_cells = Ragged.from_lists(tile["earlier_cells"]).values.reshape(
            num_vectors, -1
        )
        left, right = self._candidates(tile, vectors)
        is_match = np.zeros(len(left), bool)
        for chunk in np.array_split(
            np.arange(len(left)), 1 + len(left) * vectors.shape[1] // _VALUES_PER_STEP
        ):
            chunk = chunk[
                (earlier_cells[left[chunk]] != earlier_cells[right[chunk]]).all(axis=1)
            ]
            left_chunk = left[chunk]
            right_chunk = right[chunk]
            cosines = np.einsum(
                "ij,ij->i", vectors[left_chunk], vectors[right_chunk]
            ) / (norms[left_chunk] * norms[right_chunk])
            is_match[chunk] = cosines >= self.similarity
        left, right = left[is_match], right[is_match]
        match_counts = (
            np.bincount(left, copies[right], num_vectors)
            + np.bincount(right, copies[left], num_vectors)
        ).astype(np.int64)
        matched_rows = np.flatnonzero(match_counts)
        return (
            ids.take(matched_rows),
            match_counts[matched_rows],
            ids.take(find_local_roots(num_vectors, left, right)[matched_rows]),
        )


def _encode_distinct_vectors(valid_df: DataFrame, search: CosineSearch) -> DataFrame:
    """Deduplicate each label's vectors, keeping the smallest id, and add their code, factor and cells."""
    distinct_df = materialize_to_parquet(
        valid_df.groupBy("digest").agg(
            F.min("vec_id").alias("vec_id"),
            count("*").alias("copies"),
            first(struct("label", size("embedding").alias("dimensions"))).alias(
                "space"
            ),
            first("embedding").alias("embedding"),
        )
    )
    with_counts_df = lookup_dimension(
        distinct_df,
        materialize_to_parquet(distinct_df.groupBy("space").count()),
        "space",
        row_id=["vec_id"],
    )
    return with_batch_columns(
        with_counts_df,
        search.encode,
        "code binary, factor double, cells array<long>",
        "embedding",
        "count",
    )


def _build_block_pairs(encoded_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector once per block in each of its cells, including its own block."""
    exploded_df = encoded_df.selectExpr(
        "*", "posexplode(cells) as (deal, side)"
    ).selectExpr(
        *("vec_id", "copies", "embedding", "code", "factor"),
        "struct(space, deal, side) as cell",
        "slice(cells, 1, deal) as earlier_cells",
    )
    cell_sizes_df = exploded_df.groupBy("cell").count().where("count > 1")
    block_counts_df = materialize_to_parquet(
        cell_sizes_df.select("cell", ceil(col("count") / block_rows).alias("blocks"))
    )
    assigned_df = lookup_dimension(
        exploded_df, block_counts_df, "cell", row_id=["vec_id"]
    ).where("blocks is not null")
    assigned_df = assigned_df.withColumn(
        "block", expr("pmod(xxhash64(vec_id), blocks)")
    )
    paired_df = assigned_df.withColumn(
        "partner", expr("explode(sequence(0, blocks - 1))")
    )
    return paired_df.selectExpr(
        "*", "least(block, partner) * blocks + greatest(block, partner) as tile"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Match vectors within each ``label`` by cosine similarity. Also requires ``vec_id`` and ``embedding`` columns.

    Returns ``vec_id``, ``n_links`` (the number of direct matches), ``component_id`` (the smallest id in the
    connected component) and ``kept`` (whether the vector has that id). Exact duplicates are merged first, and
    each tile emits one row per vector, never per pair. To compare all vectors with each other, give them one label.

    A vector has no matches if its id or label is null, or if it is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different lengths are not compared. Rows are deduplicated by id, and
    other columns are ignored.
    """
    with in_phases(embeddings.sparkSession):
        vectors_df = embeddings.select(col("vec_id").cast("long"), "embedding", "label")
        digest = when(
            expr(_IS_VALID_EMBEDDING),
            unhex(sha2(to_json(struct("label", "embedding")), 256)),
        )
        vectors_df = materialize_to_parquet(
            deduplicate_by_id(vectors_df, "vec_id", "embedding").withColumn(
                "digest", digest
            )
        )
        encoded_df = materialize_to_parquet(
            _encode_distinct_vectors(vectors_df.where("digest is not null"), search)
        )
        tiles_df = _build_block_pairs(encoded_df, search.block_rows)
        matches_df = materialize_to_parquet(
            map_groups(
                tiles_df,
                ["cell", "tile"],
                search.compare,
                "vec_id long, links long, root long",
            )
        )
        components_df = connected_components(
            matches_df.select("vec_id", "root")
        ).withColumnRenamed("node", "vec_id")
        match_counts_df = matches_df.groupBy("vec_id").agg(
            F.sum("links").alias("links")
        )
        joined_df = encoded_df.join(match_counts_df, "vec_id", "left").join(
            components_df, "vec_id", "left"
        )
        by_digest_df = joined_df.selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) as links",
            "coalesce(component, vec_id) as component",
        )
        groups_df = lookup_dimension(
            vectors_df.select("vec_id", "digest"),
            by_digest_df,
            "digest",
            row_id=["vec_id"],
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) as n_links",
            "coalesce(component, vec_id) as component_id",
        )
        return materialize_to_parquet(
            groups_df.withColumn("kept", expr("vec_id <=> component_id")), keep=True
        )
