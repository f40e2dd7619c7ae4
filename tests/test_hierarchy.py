"""Test pointer-doubling hierarchy traversal against a naive parent-by-parent traversal."""

import random
from collections import Counter

import pytest

from martloom.operators.hierarchy import (
    BROKEN,
    CYCLE,
    ROOTED,
    HierarchyTraversal,
    traverse_hierarchy,
    sum_over_descendants,
)
from martloom.session import setting
from tests.support import to_multiset, make_df


def make_hierarchy() -> dict[str, str | None]:
    """Build a parent map with a deep chain, a wide fan-out, an orphan, cycles of several sizes and random branches."""
    parents = {f"chain{n}": f"chain{n - 1}" if n else None for n in range(70)}
    parents |= {f"star{n}": "chain3" for n in range(50)} | {
        "lost": "unknown",
        "alone": None,
    }
    for size in (1, 2, 3, 6, 8, 21, 36, 37):
        parents |= {
            f"ring{size}.{n}": f"ring{size}.{(n + 1) % size}" for n in range(size)
        }
    rng = random.Random(5)
    for i in range(300):
        parents[f"{rng.choice('az')}{i}"] = rng.choice(["lost", *list(parents)[-60:]])
    return parents


def path_to_root(node: str, parents: dict) -> list[str]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.fixture(scope="module", params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def found(spark, request) -> HierarchyTraversal:
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", request.param):
        return traverse_hierarchy(
            make_df(spark, "node string, parent string", make_hierarchy().items())
        )


def test_traversal_matches_naive_reference(found):
    parents, expected = make_hierarchy(), []
    for node, parent in parents.items():
        path = path_to_root(node, parents)
        next_parent = parents[path[-1]]
        if next_parent in path:
            expected.append(
                (node, parent, CYCLE, min(path[path.index(next_parent) :]), None)
            )
        else:
            expected.append(
                (
                    node,
                    parent,
                    BROKEN if next_parent else ROOTED,
                    path[-1],
                    len(path) - 1,
                )
            )
    assert to_multiset(found.ends) == to_multiset(expected)
    assert len(found.jumps) <= 8


def test_rollup_counts_each_value_once_per_ancestor(spark, found):
    parents, rng = make_hierarchy(), random.Random(6)
    values = [
        (node, group, rng.randrange(10**9))
        for node in parents
        for group in ("x", None)
        if rng.random() < 0.4
    ]
    expected = Counter()
    for node, group, amount in values:
        expected.update(
            {(ancestor, group): amount for ancestor in path_to_root(node, parents)}
        )
    totals_df = sum_over_descendants(
        make_df(
            spark,
            "node string, kind string, amount long",
            [*values, ("unknown", "x", 1)],
        ),
        found,
        by=["kind"],
        sums=["amount"],
    )
    assert to_multiset(totals_df) == to_multiset(
        (*key, amount) for key, amount in expected.items()
    )
