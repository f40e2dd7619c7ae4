"""Test connected components, MinHash deduplication and embedding deduplication against brute-force references."""

import math
import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from martloom.llm.components import connected_components
from martloom.llm.embedding_dedup import (
    CosineSearch,
    estimate_cosines,
    find_near_duplicate_vectors,
    quantize,
    normalize_and_rotate,
)
from martloom.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
    compute_shingle_sets,
    compute_signature,
)
from martloom.llm.tasks import map_groups
from tests.llm.texts import make_documents_df, make_edge_case_rows, deduplicate_by_id
from tests.support import to_multiset, make_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        components = {
            node: low if component_id == high else component_id
            for node, component_id in components.items()
        }
    return components


def brute_force_duplicate_groups(rows, shingle_words):
    def build_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + shingle_words])
            for i in range(max(bool(words), len(words) - shingle_words + 1))
        }

    shingle_sets = [
        (doc_id, build_shingles(text)) for doc_id, text in deduplicate_by_id(rows)
    ]
    eligible_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(eligible_docs, 2)
        if 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    components = reference_connected_components(dict(shingle_sets), edges)
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_connected_components_on_long_path_and_large_star(
    spark, as_if_huge, tiny_batches
):
    path = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *pairwise(path),
        *((99, leaf) for leaf in range(50, 99)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(make_df(spark, "a long, b long", edges))
    assert to_multiset(result) == to_multiset(
        item for item in expected.items() if item[0] != item[1]
    )


@pytest.mark.parametrize("words", [12, 100, 3000])
def test_densified_signatures_estimate_jaccard_similarity(prose, words):
    errors = []
    for _ in range(40):
        text = prose.text(words)
        left, right = compute_shingle_sets(
            pa.array([text, prose.edited(text, words // 4)]), 1
        )
        jaccard = len(np.intersect1d(left, right)) / len(np.union1d(left, right))
        errors.append(
            np.mean(compute_signature(left, 240) == compute_signature(right, 240))
            - jaccard
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_threshold_is_exact_and_grouping_is_transitive(spark, prose):
    words = prose.words(200)
    shingle_counts = {1: 80, 2: 100, 3: 125, 4: 157, 5: 63}
    rows = [
        (doc_id, " ".join(words[: n_shingles + 4]))
        for doc_id, n_shingles in shingle_counts.items()
    ]
    rows += [
        (6, "One  two\tTHREE"),
        (7, " one two three\n"),
        (8, "one two"),
        (9, "É"),
        (10, "é"),
    ]
    result = (
        find_near_duplicate_groups(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in result] == [1, 1, 1, 4, 5, 6, 6, 8, 9, 10]
    assert [row.n_shingles for row in result] == [
        *shingle_counts.values(),
        1,
        1,
        1,
        1,
        1,
    ]


def test_groups_match_brute_force_when_star_edges_alone_miss_pairs(
    spark, prose, as_if_huge
):
    original = prose.text(120)
    variants = [original] * 40
    for _ in range(150):
        variants.append(
            prose.edited(prose.choice(variants[35:]), prose.choice([1, 2, 3, 4, 5]))
        )
    texts = variants + [prose.text(prose.randrange(40)) for _ in range(30)]
    rows = list(
        zip(prose.sample(range(1000), len(texts)), texts, strict=True)
    ) + make_edge_case_rows(prose)
    docs = make_documents_df(spark, rows, "kept", "component", "digest")
    result = find_near_duplicate_groups(
        docs, MinHash(shingle_words=4, block_shingles=2000)
    )
    expected = brute_force_duplicate_groups(rows, 4)
    assert to_multiset(result) == to_multiset(expected)
    assert (
        10
        < len(
            {
                component_id
                for _, n_shingles, component_id, _ in expected
                if n_shingles == 117
            }
        )
        < 100
    )


def test_documents_sharing_a_template_avoid_all_pairs_comparison(
    spark, prose, monkeypatch
):
    template = prose.text(100)
    endings = [prose.text(20), prose.text(20)]
    input_row_counts = []
    texts = [f"{template} {prose.text(20)}" for _ in range(200)]
    texts += [f"{template} {endings[i % 2]} {i}" for i in range(200)]

    def spy_map_groups(tiles_df, *args):
        input_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr("martloom.llm.minhash.map_groups", spy_map_groups)
    result = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), MinHash(block_shingles=1000)
    )
    assert to_multiset(result) == to_multiset(
        brute_force_duplicate_groups(enumerate(texts), 5)
    )
    _, unmatched_pass_row_count = input_row_counts
    assert unmatched_pass_row_count < len(texts)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(
    spark, prose
):
    text = prose.text(200)
    rows = [
        (3, text),
        (3, text),
        (5, prose.edited(text, 1)),
        (None, text),
        (7, None),
        (8, None),
    ]
    result = drop_near_duplicates(make_documents_df(spark, rows, "kept", "_work"))
    assert to_multiset(result) == to_multiset(
        (*row, "kept", "_work")
        for row in [(3, text), (None, text), (7, None), (8, None)]
    )


@pytest.mark.parametrize("dimensions", [16, 64, 300])
def test_quantized_cosine_estimates_are_unbiased_and_within_error_bound(dimensions):
    search = CosineSearch()
    pair = np.zeros((2, dimensions))
    pair[0, 0], pair[1, :2] = 1, (0.98, math.sqrt(1 - 0.98**2))
    errors = []
    for seed in range(60):
        rotated = normalize_and_rotate(pair, seed)
        codes, factors = quantize(rotated[:1])
        errors.append(estimate_cosines(codes, factors, rotated[1:]).item() - 0.98)
        assert abs(errors[-1]) <= search.error_bounds(factors, dimensions).item() < 0.35
    assert abs(np.mean(errors)) < 4 * np.std(errors) / math.sqrt(len(errors))


@pytest.mark.parametrize("block_rows", [1024, 40, 6])
def test_embedding_duplicates_match_brute_force(spark, as_if_huge, block_rows):
    rng = np.random.default_rng(0)
    search = CosineSearch(block_rows=block_rows)
    centroids = rng.standard_normal((25, 96))[np.maximum(0, rng.integers(-12, 25, 260))]
    vectors = (centroids + 0.145 * rng.standard_normal(centroids.shape)) * rng.uniform(
        0.1, 9, (260, 1)
    )
    vectors[240:] = vectors[:2].repeat(10, axis=0)
    labels = rng.random(260) < 0.15
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(260, dtype=bool)
    )
    components = reference_connected_components(
        range(260), np.argwhere(np.triu(adjacency)).tolist()
    )
    rows = zip(range(260), vectors.tolist(), labels.astype(int).tolist(), strict=True)
    result = find_near_duplicate_vectors(make_df(spark, EMBEDDING_SCHEMA, rows), search)
    assert to_multiset(result) == to_multiset(
        (vec_id, adjacency[vec_id].sum(), component_id, component_id == vec_id)
        for vec_id, component_id in components.items()
    )
    assert (search.cell_plan(200) == (0, 1)) == (block_rows > 6)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    unmatched_rows = [
        (10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    matched_rows = [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
    ]
    matched_rows += [(4, [2.0], 1), (5, [3.0], 1)]
    result = find_near_duplicate_vectors(
        make_df(spark, EMBEDDING_SCHEMA, unmatched_rows + matched_rows).withColumn(
            "digest", lit(0)
        )
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    assert to_multiset(result) == to_multiset(
        expected + [(vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert (
        find_near_duplicate_vectors(make_df(spark, EMBEDDING_SCHEMA, [])).collect()
        == []
    )
