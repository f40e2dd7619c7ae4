"""Finance queries over a directory of raw tables.

Queries that persist a table write to ``output_root``, which defaults to a new shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from martloom.defaults import FISCAL_YEAR, REPORTING_CURRENCY
from martloom.plans.finance import analysis
from martloom.plans.finance.models import Finance
from martloom.plans.general.models import General
from martloom.plans.general.rates import build_rate_intervals
from martloom.plans.refresh import publish_mart


def budget_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded version of each budget line."""
    return Finance.from_folder(spark, data_dir).budget_items


def cost_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded version of each cost center, including closed ones."""
    return Finance.from_folder(spark, data_dir).cost_centers


def gl_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded version of each general ledger account, including inactive ones."""
    return Finance.from_folder(spark, data_dir).gl_accounts


def budget_with_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return budget lines with their cost center name, account name and budget variance."""
    return Finance.from_folder(spark, data_dir).budget_with_variance


def d_cost_center(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the cost center dimension: latest versions, with surrogate keys assigned in ID order."""
    return publish_mart(Finance, "d_cost_center", spark, data_dir, output_root)


def f_budget_variance(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the variance fact table: one row per budget line, with its cost center's surrogate key."""
    return publish_mart(Finance, "f_budget_variance", spark, data_dir, output_root)


def budget_variance_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and variance percentage per division and fiscal quarter, latest quarter first."""
    return Finance.from_folder(spark, data_dir).budget_variance_by_division


def cost_center_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each cost center is over, under or on budget across all periods."""
    return Finance.from_folder(spark, data_dir).cost_center_summary


def budget_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly and year-to-date budget and actuals per cost center and currency."""
    return analysis.year_to_date(Finance.from_folder(spark, data_dir))


def top_overspend_lines(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the largest overspends within each division, fiscal year and currency."""
    return analysis.largest_overspends(Finance.from_folder(spark, data_dir), count)


def budget_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision count and net change since the first load for each revised budget line."""
    return analysis.budget_revisions(Finance.from_folder(spark, data_dir))


def account_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals to every level of the chart of accounts."""
    return analysis.account_totals(Finance.from_folder(spark, data_dir))


def budget_in_reporting_currency(
    spark: SparkSession, data_dir: str, currency: str = REPORTING_CURRENCY
) -> DataFrame:
    """Convert budget lines to ``currency`` at the closing rate of their fiscal quarter."""
    rates_df = build_rate_intervals(
        General.from_folder(spark, data_dir).currency_rates_latest, currency
    )
    return analysis.convert_budget_lines(
        Finance.from_folder(spark, data_dir), rates_df, currency
    )


def budget_actual_estimate(
    spark: SparkSession, data_dir: str, from_year: int = FISCAL_YEAR
) -> DataFrame:
    """Estimate actuals for budget lines from fiscal year ``from_year`` onward, based on earlier years."""
    return analysis.estimate_actuals(Finance.from_folder(spark, data_dir), from_year)
