"""Data quality audits of raw tables and history tables.

Each audit unions its tables into a common schema and aggregates once, rather than once per table.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.staging import DEPARTMENTS, EMPLOYEES, JOBS
from martloom.session import run_concurrently
from martloom.sources.raw import read_raw
from martloom.sources.schemas import BUSINESS_KEYS


class ForeignKey(NamedTuple):
    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("employee_job_events_raw", "employee_id", "employees_raw"),
    ForeignKey("employee_job_events_raw", "manager_employee_id", "employees_raw"),
    ForeignKey("employee_job_events_raw", "department_id", "departments_raw"),
    ForeignKey("employee_job_events_raw", "job_id", "jobs_raw"),
    ForeignKey("compensation_events_raw", "employee_id", "employees_raw"),
    ForeignKey("departments_raw", "manager_employee_id", "employees_raw"),
    ForeignKey("budget_items_raw", "cost_center_id", "cost_centers_raw"),
    ForeignKey("budget_items_raw", "account_id", "gl_accounts_raw"),
    ForeignKey("gl_accounts_raw", "parent_account_id", "gl_accounts_raw"),
)

_ENTITY_TABLES = {"employee": EMPLOYEES, "department": DEPARTMENTS, "job": JOBS}


def history_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs whose history has a gap, an interval that ends before it starts, or no current version.

    Avoids a self-join: each version emits its start timestamp and, unless it is current, the timestamp
    at which its successor should start. An expected start with no matching actual start is a gap.
    """
    hr = Workforce.from_folder(spark, data_dir)
    hr.set_up(*_ENTITY_TABLES.values())
    history_dfs = [
        hr.versions(feed).selectExpr(
            f"'{entity}' as entity",
            f"{hr.feeds[feed].key} as entity_id",
            "valid_from",
            "valid_to",
            "is_current",
        )
        for entity, feed in _ENTITY_TABLES.items()
    ]
    boundaries_df = (
        reduce(DataFrame.union, history_dfs)
        .where("entity_id is not null")
        .selectExpr(
            "entity",
            "entity_id",
            "is_current",
            "valid_to < valid_from as is_inverted",
            "stack(2, valid_from, true, if(is_current, null, valid_to) + interval 1 second, false) as (moment, is_start)",
        )
    )
    boundary_counts_df = (
        boundaries_df.where("is_start or moment is not null")
        .groupBy("entity", "entity_id", "moment")
        .agg(
            expr("count_if(is_start) as starts"),
            expr("count_if(not is_start) as expectations"),
            expr("count_if(is_start and is_inverted) as inverted"),
            expr("bool_or(is_current) as has_current"),
        )
    )
    entity_stats_df = boundary_counts_df.groupBy("entity", "entity_id").agg(
        expr("sum(starts) as version_count"),
        expr("sum(if(starts = 0, expectations, 0)) as gap_count"),
        expr("sum(inverted) as inverted_count"),
        expr("bool_or(has_current) as has_current"),
    )
    return entity_stats_df.where(
        "gap_count > 0 or inverted_count > 0 or not has_current"
    )


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count the raw rows where it is null or references a missing record.

    Values are aggregated before the join, so a hot key is joined only once.
    """
    tables = {name for fk in FOREIGN_KEYS for name in (fk.table, fk.target)}
    raw_dfs = {table: read_raw(spark, data_dir, table) for table in tables}
    reference_dfs = [
        raw_dfs[fk.table].selectExpr(
            f"{index}L as id", f"'{fk.target}' as target", f"{fk.column} as value"
        )
        for index, fk in enumerate(FOREIGN_KEYS)
    ]
    target_key_dfs = [
        raw_dfs[target].selectExpr(
            f"'{target}' as target",
            f"{BUSINESS_KEYS[target][0]} as value",
            "true as is_known",
        )
        for target in sorted({fk.target for fk in FOREIGN_KEYS})
    ]
    value_counts_df = (
        reduce(DataFrame.union, reference_dfs)
        .groupBy("id", "target", "value")
        .agg(count("*").alias("uses"))
    )
    joined_df = value_counts_df.join(
        reduce(DataFrame.union, target_key_dfs).distinct(), ["target", "value"], "left"
    )
    zero_counts_df = spark.range(0, len(FOREIGN_KEYS), 1, 1).withColumn("uses", lit(0))
    is_orphan = "value is not null and is_known is null"
    counts_df = (
        joined_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            expr("sum(uses) as row_count"),
            expr("sum(if(value is null, uses, 0)) as null_rows"),
            expr(f"sum(if({is_orphan}, uses, 0)) as orphan_rows"),
            expr(f"count_if({is_orphan}) as orphan_values"),
        )
    )
    table_names, column_names, _ = (
        lit(list(names))[col("id")] for names in zip(*FOREIGN_KEYS)
    )
    return counts_df.select(
        table_names.alias("table_name"), column_names.alias("column_name"), "*"
    ).drop("id")


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw table: row, replayed row and key counts, max rows per key, null-key rows and last load time.

    Distinct ``raw_sk`` values are counted with a bitmap of 64-bit words, which is exact and keeps the shuffle small.
    """

    def read_key_columns(table: str) -> DataFrame:
        keys = BUSINESS_KEYS[table]
        padded_keys = [
            *keys,
            *["null"] * (max(map(len, BUSINESS_KEYS.values())) - len(keys)),
        ]
        return read_raw(spark, data_dir, table).selectExpr(
            f"{list(BUSINESS_KEYS).index(table)}L as id",
            *[f"string({key}) as key_{index}" for index, key in enumerate(padded_keys)],
            f"{' or '.join(f'{key} is null' for key in keys)} as is_null_key",
            "raw_sk",
            "load_ts",
        )

    combined_df = reduce(
        DataFrame.union, run_concurrently(spark, read_key_columns, BUSINESS_KEYS)
    )
    key_counts_df = combined_df.groupBy(
        combined_df.drop("raw_sk", "load_ts").columns
    ).agg(expr("count(*) as rows"), expr("max(load_ts) as load_ts"))
    bitmap_counts_df = combined_df.groupBy(
        "id", expr("shiftright(raw_sk, 6) as word")
    ).agg(expr("bit_count(bit_or(shiftleft(1L, int(raw_sk & 63)))) as identities"))
    zero_counts_df = spark.range(0, len(BUSINESS_KEYS), 1, 1).selectExpr(
        "id", "0L as rows", "0 as identities"
    )
    counts_df = key_counts_df.unionByName(
        bitmap_counts_df, allowMissingColumns=True
    ).unionByName(zero_counts_df, allowMissingColumns=True)
    profile_df = counts_df.groupBy("id").agg(
        expr("sum(rows) as row_count"),
        expr("sum(rows) - sum(identities) as replayed_rows"),
        expr("count_if(rows > 0) as key_count"),
        expr("max(rows) as max_rows_per_key"),
        expr("sum(if(is_null_key, rows, 0)) as null_key_rows"),
        expr("max(load_ts) as last_load_ts"),
    )
    return profile_df.select(
        lit(list(BUSINESS_KEYS))[col("id")].alias("table_name"), "*"
    ).drop("id")
