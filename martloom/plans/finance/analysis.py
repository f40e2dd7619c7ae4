"""Budget analyses that supplement the two standard finance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    try_divide,
    when,
)

from martloom.functions.dates import fiscal_quarter_end, fiscal_quarter_end_for_date
from martloom.functions.money import RATE_TYPE, to_base_currency, sum_amounts
from martloom.operators.effects import median_ratios
from martloom.operators.hierarchy import traverse_hierarchy, sum_over_descendants
from martloom.operators.intervals import interval_lookup
from martloom.operators.latest import top_per_key
from martloom.operators.lookup import (
    null_safe_join,
    lookup_dimension,
    materialize_if_large,
)
from martloom.operators.reductions import LOAD_ORDER
from martloom.operators.sequences import (
    KeySequences,
    apply_to_sequences,
    is_first,
    is_last,
)
from martloom.plans.finance.models import (
    BUDGET_ITEMS,
    Finance,
    variance_totals,
    with_variance,
)
from martloom.sources.scratch import materialize_to_parquet

_ESTIMATE_FACTORS = {"account_category": 0, "fiscal_quarter": 20, "division": 20}
"""Factor columns and their shrinkage prior weights: the line count at which a level gets half its effect."""


def year_to_date(finance: Finance) -> DataFrame:
    """Compute quarterly and fiscal year-to-date totals per cost center and currency."""
    partition_cols = ["cost_center_id", "currency_code", "fiscal_year"]
    ytd_window = Window.partitionBy(*partition_cols).orderBy("fiscal_quarter")
    lines_df = with_variance(finance.budget_items).where(
        "fiscal_year is not null and fiscal_quarter between 1 and 4"
    )
    return (
        lines_df.groupBy(*partition_cols, "fiscal_quarter")
        .agg(*variance_totals())
        .withColumns(
            {
                f"ytd_{name}": F.sum(f"total_{name}").over(ytd_window)
                for name in ("budget", "actual", "variance")
            }
        )
        .withColumnsRenamed(
            {"total_budget": "quarter_budget", "total_actual": "quarter_actual"}
        )
        .drop("total_variance")
    )


def largest_overspends(finance: Finance, top_n: int) -> DataFrame:
    """Return the ``top_n`` budget lines by overspend for each division, fiscal year and currency."""
    over_budget_df = with_variance(finance.budget_items).where("variance_amount > 0")
    enriched_df = finance.enrich(
        over_budget_df,
        finance.cost_centers,
        "cost_center_id",
        "cost_center_name",
        "division",
    )
    group_cols = ["division", "fiscal_year", "currency_code"]
    top_df = top_per_key(
        enriched_df,
        group_cols,
        [desc("variance_amount"), asc_nulls_last("budget_id")],
        top_n,
        "rank",
    )
    # Join accounts and compute percentages after ranking, so only the top N lines are processed.
    return with_variance(top_df.join(finance.gl_accounts, "account_id", "left")).select(
        *group_cols,
        col("rank").cast("long").alias("overspend_rank"),
        "budget_id",
        "cost_center_name",
        "account_name",
        "budget_amount",
        "actual_amount",
        "variance_amount",
        "variance_pct",
    )


def budget_revisions(finance: Finance) -> DataFrame:
    """Return the budget lines whose amount changed between loads, with their first and latest amounts."""

    def summarize_revisions(df: DataFrame, sequences: KeySequences) -> DataFrame:
        window_exprs = {
            "previous": lag("budget_amount"),
            "is_first": is_first(),
            "is_last": is_last(),
        }
        return (
            sequences.with_neighbours(df, window_exprs)
            .groupBy("budget_id")
            .agg(
                expr("max(cost_center_id) filter (where is_last) as cost_center_id"),
                expr("max(currency_code) filter (where is_last) as currency_code"),
                expr("count(*) as version_count"),
                expr(
                    "count_if(not is_first and budget_amount is distinct from previous) as revision_count"
                ),
                expr("max(budget_amount) filter (where is_first) as first_budget"),
                expr("max(budget_amount) filter (where is_last) as latest_budget"),
            )
        )

    versions_df = finance.raw(BUDGET_ITEMS).where("budget_id is not null")
    versions_df = versions_df.select(
        "budget_id", "cost_center_id", "currency_code", "budget_amount", *LOAD_ORDER
    )
    order_by = [asc_nulls_last(name) for name in LOAD_ORDER]
    summary_df = apply_to_sequences(
        versions_df,
        "budget_id",
        order_by,
        summarize_revisions,
        finance.hot(BUDGET_ITEMS, "budget_id"),
    )
    return summary_df.where("revision_count > 0").withColumn(
        "budget_change", expr("latest_budget - first_budget")
    )


def account_totals(finance: Finance) -> DataFrame:
    """Roll up budget and actuals per account, fiscal year and currency, including all descendant accounts."""
    group_cols = ["fiscal_year", "currency_code"]
    direct_totals_df = materialize_to_parquet(
        finance.budget_items.groupBy(col("account_id").alias("node"), *group_cols).agg(
            count("*").alias("line_count"),
            sum_amounts("budget_amount").alias("total_budget"),
            sum_amounts("actual_amount").alias("total_actual"),
        )
    )
    edges_df = finance.gl_accounts.selectExpr(
        "account_id as node", "parent_account_id as parent"
    )
    hierarchy = traverse_hierarchy(edges_df.where("node is not null"))
    rollup_df = sum_over_descendants(
        direct_totals_df,
        hierarchy,
        group_cols,
        ["line_count", "total_budget", "total_actual"],
    )
    direct_counts_df = direct_totals_df.select(
        "node", *group_cols, col("line_count").alias("own_lines")
    )
    return null_safe_join(
        rollup_df, direct_counts_df, ["node", *group_cols], "left"
    ).selectExpr(
        "node as account_id",
        *group_cols,
        "line_count",
        "coalesce(own_lines, 0) as own_line_count",
        "total_budget",
        "total_actual",
    )


def convert_budget_lines(
    finance: Finance, rates_df: DataFrame, currency: str
) -> DataFrame:
    """Convert each budget line to ``currency`` at the rate in effect on the last day of its fiscal quarter.

    ``rates_df`` comes from ``build_rate_intervals``. Only the few intervals containing a quarter end are joined.
    """
    period_end = fiscal_quarter_end(col("fiscal_year"), col("fiscal_quarter"))
    closing_rates_df = rates_df.where(
        fiscal_quarter_end_for_date(col("first_day")) <= col("last_day")
    )
    lines_df = interval_lookup(
        finance.budget_items.withColumn("period_end", period_end),
        materialize_if_large(closing_rates_df),
        "currency_code",
        "period_end",
        hot=finance.hot(BUDGET_ITEMS, "currency_code"),
        row_id=["budget_id"],
    )
    rate = when(col("currency_code") == currency, lit(1).cast(RATE_TYPE)).otherwise(
        col("rate")
    )
    return lines_df.withColumn("rate", rate).select(
        "budget_id",
        "currency_code",
        "period_end",
        "rate_date",
        "rate",
        to_base_currency(col("budget_amount"), col("rate")).alias("budget_converted"),
        to_base_currency(col("actual_amount"), col("rate")).alias("actual_converted"),
    )


def estimate_actuals(finance: Finance, from_year: int) -> DataFrame:
    """Estimate actuals for budget lines from fiscal year ``from_year`` onward, based on earlier years.

    The estimate is the budget multiplied by one factor each for account category, quarter and
    division. Each factor is fitted to the median residual ratio left by the previous factors, which
    makes it robust to outliers. Actuals from the estimated years are never used for fitting.
    """
    lines_df = finance.budget_items.where("budget_amount <> 0")
    lines_df = finance.enrich(
        lines_df, finance.gl_accounts, "account_id", "account_category"
    )
    lines_df = finance.enrich(
        lines_df, finance.cost_centers, "cost_center_id", "division"
    )
    is_past = (col("fiscal_year") < from_year).alias("is_past")
    lines_df = materialize_to_parquet(
        lines_df.select(
            "budget_id", "budget_amount", "actual_amount", *_ESTIMATE_FACTORS, is_past
        )
    )
    lines_df = lines_df.withColumn("scale", lit(1.0))
    train_df = lines_df.where("is_past").withColumn(
        "ratio", expr("double(actual_amount) / double(budget_amount)")
    )
    forecast_df = lines_df.where("not is_past")
    for factor, prior_weight in _ESTIMATE_FACTORS.items():
        medians_df = median_ratios(train_df, factor, try_divide("ratio", "scale"))
        effects_df = materialize_to_parquet(
            medians_df.selectExpr(
                factor,
                f"1 + (median - 1) * support / (support + {prior_weight}) as effect",
            )
        )
        train_df, forecast_df = (
            lookup_dimension(
                df, effects_df, factor, match_null=True, row_id=["budget_id"]
            )
            .withColumn("scale", expr("scale * coalesce(effect, 1)"))
            .drop("effect")
            for df in (train_df, forecast_df)
        )
    estimate = expr("budget_amount * scale as estimated_actual")
    return forecast_df.select("budget_id", "budget_amount", "actual_amount", estimate)
