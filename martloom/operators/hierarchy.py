"""Traverse parent-child hierarchies of any depth, including cycles, by pointer jumping.

Each iteration at least doubles the path length covered from every node, so depth d takes at most
about log2(d) iterations with one row per node. The transitive closure is never materialized.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr

from martloom.operators.lookup import lookup_dimension
from martloom.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, fits_broadcast
from martloom.sources.scratch import materialize_to_parquet

ROOTED = "ROOTED"
BROKEN = "BROKEN"
CYCLE = "CYCLE"

_MAX_BROADCAST_HOPS = 5
"""Path extensions per iteration when all paths fit in a broadcast, which makes the joins cheap."""


@dataclass(frozen=True)
class HierarchyTraversal:
    """The result of following parent links from every node."""

    ends: DataFrame
    """``node``, ``parent``, ``status``, ``top`` and ``depth``, the number of edges from the node to ``top``.

    The status is ROOTED if ``top`` has no parent and BROKEN if its parent is not a known node. It is
    CYCLE if the path reaches a cycle; ``top`` is then the cycle's minimum node and ``depth`` is null.
    """

    jumps: Sequence[DataFrame]
    """One jump table per iteration: ``node`` and its ``ancestors`` at 1, 2, 3... times the stride.

    The stride starts at one edge, and each later stride is the total distance covered by the previous
    iteration. Every ancestor is therefore reached in exactly one way by taking at most one jump per table.
    """


def _extend_paths(paths: DataFrame, next_paths: DataFrame, hot: HotKeys) -> DataFrame:
    """Extend each unfinished path with the path that starts at its next node.

    A path covers ``depth`` edges up to ``top``; ``beyond`` is its next node, or null once it has a
    status. If both segments have the same ``least`` node, that node was visited twice, indicating a cycle.
    """
    return lookup_dimension(
        paths, next_paths, "beyond", hot=hot, row_id=["node"]
    ).selectExpr(
        "node",
        "parent",
        "coalesce(onward.top, top) as top",
        "depth + coalesce(onward.depth + 1, 0) as depth",
        "if(onward.least = least, null, onward.beyond) as beyond",
        f"if(onward.status = '{CYCLE}', onward.least, least(least, onward.least)) as least",
        f"""case when onward is null then coalesce(status, '{BROKEN}')
                 when onward.least = least then '{CYCLE}'
                 else onward.status end as status""",
        "if(onward is null, ancestors, array_append(ancestors, beyond)) as ancestors",
    )


def _materialize_paths(paths: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the paths and return them with the number of unfinished paths."""
    metrics = Observation()
    return (
        materialize_to_parquet(
            paths.observe(metrics, count("beyond").alias("unfinished"))
        ),
        metrics.get["unfinished"],
    )


def traverse_hierarchy(edges: DataFrame) -> HierarchyTraversal:
    """Follow ``parent`` links upward from every ``node``. Nodes must be unique and non-null."""
    paths, unfinished_count = _materialize_paths(
        edges.selectExpr(
            "node",
            "parent",
            "node as top",
            "0L as depth",
            "parent as beyond",
            "node as least",
            f"if(parent is null, '{ROOTED}', null) as status",
        )
    )
    finished_paths, jumps = [], []
    while unfinished_count:
        all_paths = reduce(DataFrame.union, finished_paths, paths)
        next_paths = all_paths.selectExpr(
            "node as beyond", "struct(top, depth, beyond, least, status) as onward"
        )
        finished_paths.append(paths.where("beyond is null"))
        active_paths = paths.where("beyond is not null").withColumn(
            "ancestors", F.slice(array("node"), 1, 0)
        )
        if fits_broadcast(next_paths):
            for _ in range(_MAX_BROADCAST_HOPS):
                active_paths = _extend_paths(active_paths, next_paths, NO_HOT_KEYS)
        else:
            active_paths = _extend_paths(
                active_paths, next_paths, find_hot_keys(active_paths, "beyond")
            )
        extended_paths, unfinished_count = _materialize_paths(active_paths)
        jumps.append(extended_paths.select("node", "ancestors"))
        paths = extended_paths.drop("ancestors")
    ends = reduce(DataFrame.union, finished_paths, paths).selectExpr(
        "node",
        "parent",
        "status",
        f"if(status = '{CYCLE}', least, top) as top",
        f"if(status = '{CYCLE}', null, depth) as depth",
    )
    return HierarchyTraversal(ends, jumps)


def _propagate_to_ancestors(rows: DataFrame, jump: DataFrame) -> DataFrame:
    target_nodes = expr("explode(coalesce(array_append(ancestors, node), array(node)))")
    return (
        rows.join(jump, "node", "left")
        .withColumn("node", target_nodes)
        .drop("ancestors")
    )


def roll_up(
    df: DataFrame,
    traversal: HierarchyTraversal,
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each node's values with those of all its descendants, grouped by ``by``.

    ``df`` must be unique on ``node`` and ``by``. A node with many descendants causes no skew,
    because values are partially aggregated before each shuffle. Results for cycle members are not
    meaningful, since values propagate around a cycle more than once.
    """
    agg_exprs = [F.sum(name).alias(name) for name in sums] + [
        F.max(name).alias(name) for name in maxima
    ]
    for jump in traversal.jumps:
        df = _propagate_to_ancestors(df, jump).groupBy("node", *by).agg(*agg_exprs)
    return df


def sum_over_descendants(
    df: DataFrame, traversal: HierarchyTraversal, by: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Sum the values of each node and all its descendants, counting each exactly once.

    Cycle members are descendants of each other, so each gets the total of the cycle and all its
    descendants. ``df`` is read twice; rows for unknown nodes are ignored.
    """
    node_cycles = traversal.ends.selectExpr(
        "node", f"if(status = '{CYCLE}', top, null) as ring"
    )
    cycle_members = reduce(
        _propagate_to_ancestors, traversal.jumps, node_cycles.where("node = ring")
    ).distinct()
    node_values = df.join(node_cycles, "node")
    tree_totals = roll_up(node_values.drop("ring"), traversal, by, sums).join(
        cycle_members, "node", "left_anti"
    )
    cycle_totals = node_values.groupBy("ring", *by).agg(
        *[F.sum(name).alias(name) for name in sums]
    )
    return tree_totals.unionByName(
        cycle_members.join(cycle_totals, "ring").drop("ring")
    )
