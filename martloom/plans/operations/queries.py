"""Jobs that modify stored tables. Each returns the data it wrote, or metrics computed from that data.

Output goes under ``output_root`` if given, otherwise to a new shared scratch directory.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from martloom.defaults import AS_OF, BOOKS_CLOSED_DATE
from martloom.functions.dates import loaded_before
from martloom.functions.money import sum_amounts
from martloom.operators.lookup import null_safe_join, lookup_dimension
from martloom.plans.domain import Domain, select_business_columns
from martloom.plans.finance.models import ACCOUNTS, BUDGET_ITEMS, COST_CENTERS, Finance
from martloom.plans.general.models import COUNTRIES, QUOTES, General
from martloom.plans.operations.trials import diff_mart_rows, run_sandbox_load
from martloom.plans.operations.warehouse import DOMAINS, refresh_warehouse
from martloom.plans.refresh import refresh_domain, store_marts
from martloom.plans.workforce.columns import DIMENSION_KEYS
from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.staging import (
    EMPLOYEES,
    history_view,
    format_validity_bounds,
)
from martloom.session import run_concurrently
from martloom.sources.deliveries import load_rows, rejected_table_name
from martloom.sources.landing import (
    LANDING_LINES_TABLE,
    QUARANTINE_TABLE,
    validate_lines,
    load_deliveries,
    get_rejected_lines,
)
from martloom.sources.merge import merge_into
from martloom.sources.raw import (
    append_identified,
    import_raw,
    read_raw,
    table_file_name,
)
from martloom.sources.schemas import SCHEMAS
from martloom.sources.scratch import (
    new_scratch_path,
    releasing_scratch,
    new_scoped_scratch_path,
)
from martloom.sources.store import Store, Version
from martloom.streaming.feeds import read_feed
from martloom.streaming.marts import maintain_marts

# Maps each master data table to its display name column.
_MASTER_NAME_COLUMNS = {
    COST_CENTERS: "cost_center_name",
    ACCOUNTS: "account_name",
    COUNTRIES: "country_name",
}
# Business key columns of each workforce mart.
_MART_KEYS = {
    "d_department_current": ["department_id"],
    "d_job_current": ["job_id"],
    "d_employee_current": ["employee_id"],
    "f_employee_job_history": ["employee_id", "valid_from"],
    "f_employee_comp_history": ["employee_id", "valid_from"],
}


def _union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, tables)


def _first_existing_column(model: DataFrame, *column_names: str) -> Column:
    """Return the first of ``column_names`` present in ``model``, or a null literal if there is none."""
    return next(
        (col(name) for name in column_names if name in model.columns), lit(None)
    )


def _append_raw_rows(store: Store, tables: Mapping[str, DataFrame]) -> Version:
    """Append rows unmodified to the store's raw tables and return the unpublished version."""
    version = store.current()
    run_concurrently(
        store.spark,
        lambda table: append_identified(version, table, tables[table]),
        tables,
    )
    return version


def _publish_with_marts(
    kind: type[Domain],
    version: Version,
    data_dir: str | None = None,
    keep: Collection[str] = (),
) -> None:
    with releasing_scratch(version.store.spark):
        store_marts(kind.from_store(version, data_dir), version, keep)
    version.publish()


# Refreshes


def _refresh_and_measure(
    domain: Domain,
    output_root: str | None,
    metrics_fn: Callable[[DataFrame], list[Column]],
) -> DataFrame:
    """Publish the marts, register all models as views and return one row of metrics per mart and report."""
    spark = domain.spark
    refresh_domain(
        domain,
        Store(
            spark,
            f"{output_root or new_scratch_path(spark, 'warehouse')}/{domain.name}",
        ),
    )
    domain.register_views()

    def compute_metrics(name: str) -> DataFrame:
        model = spark.table(name)
        metrics_df = model.agg(count("*").alias("row_count"), *metrics_fn(model))
        return metrics_df.selectExpr(
            f"'{name}' as model", f"'{domain.layers()[name]}' as layer", "*"
        )

    return _union_all(map(compute_metrics, domain.marts() + domain.reports))


def hr_domain_refresh(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Refresh the workforce domain and count each model's total rows and rows with a null dimension key."""

    def build_metrics(model: DataFrame) -> list[Column]:
        has_null_key = (
            " or ".join(
                f"{key} is null" for key in DIMENSION_KEYS if key in model.columns
            )
            or "false"
        )
        return [expr(f"count_if({has_null_key}) as unkeyed_rows")]

    return _refresh_and_measure(
        Workforce.from_folder(spark, data_dir, as_of, verify=True),
        output_root,
        build_metrics,
    )


def finance_domain_refresh(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Refresh the finance domain and return each model's row count and control totals."""

    def build_metrics(model: DataFrame) -> list[Column]:
        return [
            sum_amounts(
                _first_existing_column(model, f"{name}_amount", f"total_{name}")
            ).alias(f"{name}_total")
            for name in ("budget", "actual")
        ]

    return _refresh_and_measure(
        Finance.from_folder(spark, data_dir, verify=True), output_root, build_metrics
    )


def general_domain_refresh(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Refresh the general domain and return each model's row count and date range."""

    def build_metrics(model: DataFrame) -> list[Column]:
        date_col = _first_existing_column(model, "full_date", "rate_date").cast("date")
        return [F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")]

    return _refresh_and_measure(
        General.from_folder(spark, data_dir, verify=True), output_root, build_metrics
    )


# Loads


def landing_validation(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Validate all landing lines without loading them, and quarantine those that would be rejected."""
    validated_df = validate_lines(
        read_raw(spark, data_dir, LANDING_LINES_TABLE, verify=True)
    )
    rejected_df = get_rejected_lines(validated_df).dropDuplicates(["line_id"])
    quarantine_df = Store(
        spark, output_root or new_scratch_path(spark, "validation")
    ).save(QUARANTINE_TABLE, rejected_df)
    return quarantine_df.drop("line_text", "received_at")


def _load_table(
    spark: SparkSession, data_dir: str, table: str, output_root: str | None
) -> DataFrame:
    """Load a table's landing lines into its stored copy and return the rows that came from those lines."""
    version = Store(spark, output_root or new_scratch_path(spark, "load")).current()
    load_deliveries(version, data_dir, [table], copy_input=True)
    version.publish()
    return (
        version.read(table)
        .where("line_id is not null")
        .select("line_id", *SCHEMAS[table].names)
    )


def employees_load(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the delivered employee lines, preserving ``raw_sk`` where a line provides one."""
    return _load_table(spark, data_dir, EMPLOYEES, output_root)


def budget_items_load(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the delivered budget lines, rounding amounts to two decimal places."""
    return _load_table(spark, data_dir, BUDGET_ITEMS, output_root)


def currency_rates_load(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the delivered exchange rate quotes, rounding rates to eight decimal places."""
    return _load_table(spark, data_dir, QUOTES, output_root)


def master_data_load(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cutoff: date = BOOKS_CLOSED_DATE,
) -> DataFrame:
    """Load the cost centers, accounts and countries received since ``cutoff`` and return each row's outcome.

    A row is ``rejected`` if a code is too long, ``current`` if it is now the current record for its ID,
    and ``unused`` otherwise.
    """
    store = Store(spark, output_root or new_scratch_path(spark, "master-data"))
    tables = {
        table: read_raw(spark, data_dir, table, verify=True)
        for table in _MASTER_NAME_COLUMNS
    }
    is_before_cutoff = loaded_before(cutoff)
    stored_version = store.current()
    version = _append_raw_rows(
        store,
        {
            table: tables[table].where(is_before_cutoff)
            for table in tables
            if table not in stored_version
        },
    )
    delivery = {
        table: df.where(~is_before_cutoff).withColumnRenamed("raw_sk", "source_sk")
        for table, df in tables.items()
    }
    load_rows(version, delivery, label="source_sk")
    version.publish()

    def get_load_outcomes(table: str) -> DataFrame:
        reduction = (Finance.feeds | General.feeds)[table]
        raw_df = version.read(table)
        current_df = reduction.build(raw_df).selectExpr(
            "raw_sk", "'current' as outcome"
        )
        outcomes_df = (
            raw_df.where("source_sk is not null")
            .join(current_df, "raw_sk", "left")
            .fillna({"outcome": "unused"})
        )
        if rejected_table_name(table) in version:
            rejected_df = version.read(rejected_table_name(table)).withColumn(
                "outcome", lit("rejected")
            )
            outcomes_df = outcomes_df.unionByName(rejected_df, allowMissingColumns=True)
        record_exprs = (
            f"{reduction.key} as business_id",
            f"{_MASTER_NAME_COLUMNS[table]} as record_name",
        )
        return outcomes_df.selectExpr(
            f"'{table}' as table_name",
            "source_sk",
            "raw_sk",
            *record_exprs,
            "active_flag",
            "load_ts",
            "outcome",
        )

    return _union_all(map(get_load_outcomes, tables))


# Merges


def _build_and_merge_staging(
    domain: Domain, feed: str, cutoff: date, output_root: str | None
) -> list[DataFrame]:
    """Publish a feed's staging table as of ``cutoff``, merge in later rows and return the table before and after."""
    version = Store(
        domain.spark, output_root or new_scratch_path(domain.spark, "merge")
    ).current()
    table, snapshots = feed.removesuffix("_raw"), []
    for batch_filter in (loaded_before(cutoff), ~loaded_before(cutoff)):
        merge_into(
            version, table, domain.feeds[feed], domain.raw(feed).where(batch_filter)
        )
        version.publish()
        snapshots.append(version.read(table))
    return snapshots


def budget_items_merge(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cutoff: date = BOOKS_CLOSED_DATE,
) -> DataFrame:
    """Upsert rows loaded since ``cutoff`` into the stored budget lines and report each line's merge action."""
    finance = Finance.from_folder(spark, data_dir, verify=True)
    before_df, after_df = _build_and_merge_staging(
        finance, BUDGET_ITEMS, cutoff, output_root
    )
    joined_df = null_safe_join(
        after_df,
        before_df.selectExpr("budget_id", "raw_sk as old_sk"),
        ["budget_id"],
        "left",
    )
    action = expr(
        "case when old_sk is null then 'inserted' when old_sk = raw_sk then 'kept' else 'updated' end"
    )
    return select_business_columns(
        joined_df.withColumn("merge_action", action).drop("old_sk")
    )


def employees_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    cutoff: date = BOOKS_CLOSED_DATE,
) -> DataFrame:
    """Merge records loaded since ``cutoff`` into the stored history and flag the affected employee IDs."""
    hr = Workforce.from_folder(spark, data_dir, verify=True)
    _, merged_df = _build_and_merge_staging(hr, EMPLOYEES, cutoff, output_root)
    affected_ids_df = (
        hr.raw(EMPLOYEES)
        .where(~loaded_before(cutoff))
        .selectExpr("employee_id", "true as is_touched")
        .distinct()
    )
    flagged_df = lookup_dimension(
        history_view(merged_df), affected_ids_df, "employee_id", match_null=True
    )
    return format_validity_bounds(flagged_df.fillna({"is_touched": False}))


# Sandbox loads and recovery drills


def finance_sandbox_trial(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    sandbox: str = "delivery-trial",
) -> DataFrame:
    """Load the delivered budget lines into a sandbox only, and return the division report for base and sandbox."""
    base_store = Store(spark, output_root or new_scratch_path(spark, Finance.name))
    version = base_store.current()
    import_raw(version, data_dir, Finance.feeds)
    _publish_with_marts(Finance, version)

    sandbox_store = base_store.sandbox(sandbox)
    version = sandbox_store.current()
    load_deliveries(version, data_dir, [BUDGET_ITEMS], copy_input=True)
    _publish_with_marts(Finance, version, keep=Finance.marts_without([BUDGET_ITEMS]))

    def build_report(environment: str, published_version: Version) -> DataFrame:
        finance = Finance.published(published_version, None)
        return finance.budget_variance_by_division.select(
            lit(environment).alias("environment"), "*"
        )

    return build_report("base", base_store.current()).union(
        build_report("sandbox", sandbox_store.current())
    )


def hr_delivery_load(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    sandbox: str = "delivery-trial",
    cutoff: date = BOOKS_CLOSED_DATE,
) -> DataFrame:
    """Load departments, jobs and events received since ``cutoff`` into a sandbox and return the changed mart rows."""
    base_store = Store(spark, output_root or new_scratch_path(spark, Workforce.name))
    read_raw_feed = Workforce.from_folder(spark, data_dir, verify=True).raw
    is_before_cutoff = loaded_before(cutoff)
    delivery = {
        feed: read_raw_feed(feed).where(~is_before_cutoff)
        for feed in Workforce.feeds
        if feed != EMPLOYEES
    }
    base_version, base_domain = base_store.current(), None
    with releasing_scratch(spark):
        if not base_version.number:
            initial_tables = {
                feed: (
                    read_raw_feed(feed).where(is_before_cutoff)
                    if feed in delivery
                    else read_raw_feed(feed)
                )
                for feed in Workforce.feeds
            }
            base_version = _append_raw_rows(base_store, initial_tables)
            base_domain = Workforce.from_store(base_version, None)
            store_marts(base_domain, base_version)
            base_version.publish()
        sandbox_version = run_sandbox_load(
            Workforce, base_store, sandbox, delivery, None, AS_OF, base_domain
        )

    def get_mart_changes(mart: str) -> DataFrame:
        diff_df = diff_mart_rows(
            base_version.read(mart), sandbox_version.read(mart), _MART_KEYS[mart]
        )
        return diff_df.select(
            lit(mart).alias("model"),
            col(_MART_KEYS[mart][0]).alias("business_id"),
            _first_existing_column(diff_df, "valid_from")
            .cast("date")
            .alias("valid_from"),
            "change_type",
            "changed_columns",
        )

    return _union_all(run_concurrently(spark, get_mart_changes, _MART_KEYS))


def stream_finance_recovery(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[date, date] = (date(2022, 1, 1), BOOKS_CLOSED_DATE),
) -> DataFrame:
    """Run a recovery drill that combines a load, a batch refresh, a stream and a restore on one store.

    The raw rows arrive in three batches, split at ``cutoffs``. A snapshot is taken after the first and
    restored after a stream has ingested the second. Returns the fact table published by the next stream
    run, with the rolled-back batch reprocessed and no loaded line lost.
    """
    store = Store(spark, new_scratch_path(spark, "recovery-drill"))
    is_first_batch, is_before_third_batch = map(loaded_before, cutoffs)
    with releasing_scratch(spark):
        inbox_dir = new_scoped_scratch_path(spark, "inbox")

        def write_batch(batch_filter: Column) -> None:
            def copy_to_inbox(table: str) -> None:
                batch_df = read_raw(spark, data_dir, table, verify=True).where(
                    batch_filter
                )
                batch_df.write.parquet(
                    f"{inbox_dir}/{table_file_name(table)}", mode="append"
                )

            run_concurrently(spark, copy_to_inbox, Finance.feeds)

        def run_stream() -> None:
            feeds = {feed: read_feed(spark, inbox_dir, feed) for feed in Finance.feeds}
            maintain_marts(Finance, feeds, store, as_of=AS_OF, drain=True)

        write_batch(is_first_batch)
        version = store.current()
        load_deliveries(version, data_dir, [BUDGET_ITEMS])
        _publish_with_marts(Finance, version, inbox_dir)
        store.snapshot("first-delivery")
        write_batch(~is_first_batch & is_before_third_batch)
        run_stream()
        store.restore("first-delivery")
        write_batch(~is_before_third_batch)
        run_stream()
    return store.read("f_budget_variance")


def hr_snapshot_restore(
    spark: SparkSession, data_dir: str, cutoff: date = BOOKS_CLOSED_DATE
) -> DataFrame:
    """Run a rollback drill: snapshot the workforce as of ``cutoff``, load later rows, then restore the snapshot.

    Returns the row count of every published raw table and mart after each of the three steps.
    """
    store = Store(spark, new_scratch_path(spark, "rollback-drill"))
    source = Workforce.from_folder(spark, data_dir, verify=True)

    def load_and_refresh(batch_filter: Column) -> None:
        version = _append_raw_rows(
            store, {feed: source.raw(feed).where(batch_filter) for feed in source.feeds}
        )
        _publish_with_marts(Workforce, version)

    versions_by_stage = {}
    load_and_refresh(loaded_before(cutoff))
    store.snapshot("books-closed")
    versions_by_stage["snapshot"] = store.current()
    load_and_refresh(~loaded_before(cutoff))
    versions_by_stage["changed"] = store.current()
    store.restore("books-closed")
    versions_by_stage["restored"] = store.current()
    return _union_all(
        version.row_counts().selectExpr(f"'{stage}' as stage", "*")
        for stage, version in versions_by_stage.items()
    )


def warehouse_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    stop_after: str = "d_employee_current",
) -> DataFrame:
    """Run a restart drill: interrupt a refresh of all domains, resume it and report which run published each model."""
    root = new_scratch_path(spark, "restart-drill")
    if not refresh_warehouse(spark, list(DOMAINS), data_dir, root, as_of, stop_after):
        refresh_warehouse(spark, list(DOMAINS), data_dir, root, as_of)
    published_versions = {
        name: Store(spark, f"{root}/{name}").current() for name in DOMAINS
    }
    return _union_all(
        version.row_counts().selectExpr(
            f"'{name}' as domain",
            "table_name as model",
            "row_count",
            f"{version.notes['run']}L as published_in_run",
        )
        for name, version in published_versions.items()
    )
