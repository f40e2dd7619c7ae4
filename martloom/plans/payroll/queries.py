"""Annual salary reports: totals in a reporting currency and comparison with the staff budget."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from martloom.defaults import AS_OF, FISCAL_YEAR, REPORTING_CURRENCY
from martloom.functions.money import TOTAL_TYPE, to_base_currency, sum_amounts
from martloom.operators.lookup import lookup_dimension, materialize_if_large
from martloom.plans.finance.models import Finance
from martloom.plans.general.models import General
from martloom.plans.general.rates import build_rate_intervals
from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.staging import PAY_EVENTS

STAFF_COSTS_CATEGORY = "Staff costs"


def payroll_in_reporting_currency(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    currency: str = REPORTING_CURRENCY,
) -> DataFrame:
    """Sum active employees' salaries per business unit, converted at the exchange rates in effect on ``as_of``.

    Each salary is rounded before aggregation. Employees with no salary or rate are counted as unconverted.
    """
    hr = Workforce.from_folder(spark, data_dir, as_of)
    staff_df = hr.active_staff(
        "employee_id",
        "current_business_unit",
        "current_currency_code",
        "current_salary_amount",
    )
    rates_df = build_rate_intervals(
        General.from_folder(spark, data_dir).currency_rates_latest, currency
    )
    rates_df = rates_df.where(
        lit(as_of).between(col("first_day"), col("last_day"))
    ).select("currency_code", "rate")
    hot_keys = hr.hot(PAY_EVENTS, "currency_code")
    staff_with_rates_df = lookup_dimension(
        staff_df,
        materialize_if_large(rates_df),
        "currency_code",
        hot=hot_keys,
        row_id=["employee_id"],
    )
    rate = when(col("currency_code") == currency, 1).otherwise(col("rate"))
    return (
        staff_with_rates_df.withColumn(
            "salary", to_base_currency(col("salary_amount"), rate)
        )
        .groupBy("business_unit")
        .agg(
            count("*").alias("employee_count"),
            count_if(isnull("salary")).alias("unconverted_count"),
            sum_amounts("salary").alias("total_salary"),
        )
    )


def payroll_vs_budget(
    spark: SparkSession, data_dir: str, fiscal_year: int = FISCAL_YEAR
) -> DataFrame:
    """Return the staff budget remaining after salaries, per cost center and currency."""
    staff_df = Workforce.from_folder(spark, data_dir).active_staff(
        "current_cost_center", "current_currency_code", "current_salary_amount"
    )
    finance = Finance.from_folder(spark, data_dir)
    budget_lines_df = finance.budget_items.where(col("fiscal_year") == fiscal_year)
    budget_lines_df = finance.enrich(
        budget_lines_df, finance.gl_accounts, "account_id", "account_category"
    )
    staff_budgets_df = budget_lines_df.where(
        col("account_category") == STAFF_COSTS_CATEGORY
    ).selectExpr(
        "upper(cost_center_id) as cost_center_id",
        "upper(currency_code) as currency_code",
        "budget_amount",
        "1 as line",
    )
    salaries_df = staff_df.selectExpr(
        "cost_center as cost_center_id",
        "currency_code",
        "salary_amount",
        "1 as employee",
    )
    zero_amount = lit(0).cast(TOTAL_TYPE)
    return (
        salaries_df.unionByName(staff_budgets_df, allowMissingColumns=True)
        .dropna(subset=["cost_center_id", "currency_code"])
        .groupBy("cost_center_id", "currency_code")
        .agg(
            count("employee").alias("employee_count"),
            count("line").alias("budget_line_count"),
            coalesce(sum_amounts("salary_amount"), zero_amount).alias("payroll_amount"),
            coalesce(sum_amounts("budget_amount"), zero_amount).alias("staff_budget"),
        )
        .withColumn("headroom", col("staff_budget") - col("payroll_amount"))
    )
