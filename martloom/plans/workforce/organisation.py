"""Reporting chains and spans of control for a manager hierarchy of any depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from martloom.operators.hierarchy import (
    CYCLE,
    HierarchyTraversal,
    traverse_hierarchy,
    roll_up,
)
from martloom.plans.workforce.models import Workforce
from martloom.sources.scratch import materialize_to_parquet


def _traverse_manager_hierarchy(hr: Workforce) -> HierarchyTraversal:
    """Traverse the hierarchy defined by each employee's latest job event, including terminated employees."""
    current_jobs_df = hr.open_job_spells.where("employee_id is not null")
    return traverse_hierarchy(
        current_jobs_df.selectExpr(
            "employee_id as node", "manager_employee_id as parent"
        )
    )


def resolve_reporting_chains(hr: Workforce) -> DataFrame:
    """Return the root, depth and status of each employee's reporting chain. Cyclic chains have a null root."""
    return _traverse_manager_hierarchy(hr).ends.selectExpr(
        "node as employee_id",
        "parent as manager_employee_id",
        "status as chain_status",
        f"if(status = '{CYCLE}', null, top) as top_employee_id",
        "depth",
    )


def compute_total_spans(hr: Workforce) -> DataFrame:
    """Compute the size and height of each manager's subtree, excluding cyclic reporting chains."""
    traversal = _traverse_manager_hierarchy(hr)
    subordinates_df = traversal.ends.where("depth > 0")
    subordinates_df = subordinates_df.join(
        hr.employees_current.selectExpr("employee_id as node", "is_active"),
        "node",
        "left",
    )
    teams_df = materialize_to_parquet(
        subordinates_df.groupBy(col("parent").alias("node")).agg(
            count("*").alias("people"),
            count_if("is_active").alias("active"),
            F.max("depth").alias("lowest"),
        )
    )
    subtree_totals_df = roll_up(
        teams_df, traversal, sums=["people", "active"], maxima=["lowest"]
    )
    direct_reports_df = teams_df.selectExpr(
        "node", "people as direct_reports", "lowest - 1 as own_depth"
    )
    return direct_reports_df.join(subtree_totals_df, "node").selectExpr(
        "node as manager_employee_id",
        "direct_reports",
        "people as total_reports",
        "active as active_reports",
        "lowest - own_depth as levels_below",
    )
