"""Staging models, marts and variance reports for the finance domain."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first

from martloom.functions.money import budget_status, percent, sum_amounts
from martloom.operators.lookup import lookup_dimension
from martloom.operators.numbering import with_surrogate_key
from martloom.operators.reductions import LatestPerKey
from martloom.operators.skew import NO_HOT_KEYS, fits_broadcast
from martloom.plans.domain import Domain, select_business_columns
from martloom.sources.schemas import BUSINESS_KEYS

BUDGET_ITEMS = "budget_items_raw"
COST_CENTERS = "cost_centers_raw"
ACCOUNTS = "gl_accounts_raw"


def with_variance(lines_df: DataFrame) -> DataFrame:
    """Add the variance (actual minus budget) as an amount and as a percentage of the budget."""
    variance = col("actual_amount") - col("budget_amount")
    return lines_df.withColumns(
        {
            "variance_amount": variance,
            "variance_pct": percent(variance, col("budget_amount")),
        }
    )


def variance_totals() -> list[Column]:
    """Return the budget, actual and variance sums. A line with a null actual counts only toward the budget."""
    return [
        sum_amounts(f"{name}_amount").alias(f"total_{name}")
        for name in ("budget", "actual", "variance")
    ]


class Finance(Domain):
    """Two marts and two reports built from the latest record of each budget line, cost center and account."""

    name = "finance"
    feeds = {
        feed: LatestPerKey(BUSINESS_KEYS[feed])
        for feed in (BUDGET_ITEMS, COST_CENTERS, ACCOUNTS)
    }
    references = {BUDGET_ITEMS: ("cost_center_id", "account_id", "currency_code")}
    staging = ("budget_items", "cost_centers", "gl_accounts", "budget_with_variance")
    mart_waves = (("d_cost_center",), ("f_budget_variance",))
    mart_feeds = {"d_cost_center": (COST_CENTERS,), "f_budget_variance": tuple(feeds)}
    row_for_row = {"f_budget_variance": BUDGET_ITEMS}
    reports = ("budget_variance_by_division", "cost_center_summary")
    freshness = "24 hours"

    # Staging

    @cached_property
    def budget_items(self) -> DataFrame:
        return select_business_columns(self.staged(BUDGET_ITEMS))

    @cached_property
    def cost_centers(self) -> DataFrame:
        return select_business_columns(self.staged(COST_CENTERS))

    @cached_property
    def gl_accounts(self) -> DataFrame:
        return select_business_columns(self.staged(ACCOUNTS))

    def enrich(
        self,
        lines_df: DataFrame,
        dimension_df: DataFrame,
        join_key: str,
        *attributes: str,
    ) -> DataFrame:
        """Left join cost center or account attributes onto budget lines, keeping unmatched lines."""
        dimension_df = dimension_df.select(join_key, *attributes)
        hot_keys = (
            NO_HOT_KEYS
            if fits_broadcast(dimension_df)
            else self.hot(BUDGET_ITEMS, join_key)
        )
        return lookup_dimension(
            lines_df, dimension_df, join_key, hot=hot_keys, row_id=["budget_id"]
        )

    def _described_lines(self, centers_df: DataFrame, center_key: str) -> DataFrame:
        center_cols = [center_key, "cost_center_name", "division"]
        account_cols = ["account_id", "account_name", "account_type"]
        lines_df = self.enrich(self.budget_items, self.gl_accounts, *account_cols)
        lines_df = self.enrich(
            lines_df, centers_df, *dict.fromkeys(["cost_center_id", *center_cols])
        )
        amount_cols = [
            "budget_amount",
            "actual_amount",
            "variance_amount",
            "variance_pct",
            "currency_code",
        ]
        return with_variance(lines_df).select(
            "budget_id",
            "fiscal_year",
            "fiscal_quarter",
            *center_cols,
            *account_cols,
            *amount_cols,
            "budget_version",
        )

    @cached_property
    def budget_with_variance(self) -> DataFrame:
        return self._described_lines(self.cost_centers, "cost_center_id")

    # Marts

    @cached_property
    def d_cost_center(self) -> DataFrame:
        return with_surrogate_key(
            self.cost_centers, ["cost_center_id"], "cost_center_key"
        )

    @cached_property
    def f_budget_variance(self) -> DataFrame:
        return self._described_lines(self.d_cost_center, "cost_center_key")

    # Reports. Note that these sum amounts across currencies and budget versions.

    def _is_stored(self) -> bool:
        """Return whether all marts are stored. If not, reports read the staging models and skip surrogate keys."""
        return self.stored_marts.issuperset(self.marts())

    @cached_property
    def budget_variance_by_division(self) -> DataFrame:
        if self._is_stored():
            lines_df = self.f_budget_variance
        else:
            lines_df = with_variance(
                self.enrich(
                    self.budget_items, self.cost_centers, "cost_center_id", "division"
                )
            )
        period_cols = ["fiscal_year", "fiscal_quarter"]
        return (
            lines_df.groupBy("division", *period_cols)
            .agg(*variance_totals())
            .withColumn(
                "variance_pct", percent(col("total_variance"), col("total_budget"))
            )
            .orderBy(*map(desc_nulls_first, period_cols), asc_nulls_last("division"))
        )

    @cached_property
    def cost_center_summary(self) -> DataFrame:
        """Totals per cost center, pre-aggregated so that a center with many lines does not skew the join."""
        if self._is_stored():
            lines_df = self.f_budget_variance
            centers_df = self.d_cost_center
            join_key = "cost_center_key"
        else:
            lines_df = with_variance(self.budget_items)
            centers_df = self.cost_centers
            join_key = "cost_center_id"
        return (
            lines_df.groupBy(join_key)
            .agg(*variance_totals())
            .join(centers_df, join_key)
            .groupBy("cost_center_name", "division", "budget_owner")
            .agg(
                F.sum("total_budget").alias("total_budget"),
                F.sum("total_actual").alias("total_actual"),
                budget_status(F.sum("total_variance")).alias("over_under_budget"),
            )
            .orderBy(asc_nulls_last("division"), asc_nulls_last("cost_center_name"))
        )
