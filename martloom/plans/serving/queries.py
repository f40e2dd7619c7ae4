"""SQL reports that run under a role, with the same access controls as user queries."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martloom.plans.finance.models import Finance
from martloom.plans.general.models import General
from martloom.plans.refresh import refresh_domain
from martloom.plans.serving.statements import query_warehouse, run_sql
from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.staging import EMPLOYEES, PAY_EVENTS
from martloom.session import run_concurrently
from martloom.sources.scratch import new_scratch_path, releasing_scratch
from martloom.sources.store import Store

_GROUPED_RAW_ROWS_SQL = {
    EMPLOYEES: """
        SELECT employee_id, first_name, last_name, email, date_of_birth, gender, count(*) AS row_count
        FROM employees_raw GROUP BY ALL""",
    PAY_EVENTS: """
        SELECT employee_id, salary_amount, bonus_target_pct, currency_code, count(*) AS row_count
        FROM compensation_events_raw GROUP BY ALL""",
}

# Aggregate facts before joining the date dimension, so that a high-volume date does not skew the join.
_AMOUNTS_SQL = {
    Workforce: """
        SELECT fiscal_year, fiscal_quarter, currency_code, row_count, amount
        FROM (
            SELECT valid_from, currency_code, count(*) AS row_count, sum(salary_amount) AS amount
            FROM f_employee_comp_history GROUP BY ALL
        ) LEFT JOIN d_date ON date_key = year(valid_from) * 10000L + month(valid_from) * 100 + day(valid_from)""",
    Finance: """
        SELECT fiscal_year, fiscal_quarter, currency_code, 1 AS row_count, budget_amount AS amount
        FROM f_budget_variance""",
}
_TOTALS_BY_QUARTER_AND_CURRENCY_SQL = """
    WITH totals AS (
        SELECT fiscal_year, fiscal_quarter, currency_code,
               sum(row_count) AS row_count, sum(cast(amount AS decimal(38, 2))) AS total_amount
        FROM ({amounts}) GROUP BY ALL
    ), quarters AS (
        SELECT fiscal_year, fiscal_quarter, count_if(is_weekend IS NOT TRUE AND is_holiday IS NOT TRUE) AS days
        FROM d_date GROUP BY ALL
    ), currencies AS (
        SELECT currency_code, count(*) AS countries FROM d_country GROUP BY ALL
    )
    SELECT fiscal_year, fiscal_quarter, currency_code, row_count, total_amount,
           coalesce(days, 0) AS working_days, coalesce(countries, 0) AS country_count
    FROM totals LEFT JOIN quarters USING (fiscal_year, fiscal_quarter) LEFT JOIN currencies USING (currency_code)"""


def raw_tables_sql_by_role(
    spark: SparkSession,
    data_dir: str,
    roles: Iterable[str] = ("DEVELOPER", "DATASTEWARD", "MANAGER", "ANALYST"),
) -> DataFrame:
    """Group the raw employee and pay rows under each role. Rows that are identical after masking share a group."""
    hr = Workforce.from_folder(spark, data_dir)
    result_dfs = [
        run_sql(statement, role, hr).select(
            lit(role).alias("role"), lit(table).alias("table_name"), "*"
        )
        for role in roles
        for table, statement in _GROUPED_RAW_ROWS_SQL.items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), result_dfs
    )
    return combined_df.selectExpr("* except (row_count)", "row_count")


def cross_domain_sql(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    role: str = "data_steward",
) -> DataFrame:
    """Publish all domains, then sum pay and budgets by fiscal quarter and currency using the shared dimensions."""
    root = output_root or new_scratch_path(spark, "warehouse")
    stores = {
        domain_cls: Store(spark, f"{root}/{domain_cls.name}")
        for domain_cls in (Workforce, Finance, General)
    }
    domains = [
        domain_cls.from_store(store.current(), data_dir)
        for domain_cls, store in stores.items()
    ]
    with releasing_scratch(spark):
        run_concurrently(
            spark, lambda domain: refresh_domain(domain, stores[type(domain)]), domains
        )
    report_dfs = []
    for domain_cls, amounts_sql in _AMOUNTS_SQL.items():
        statement = _TOTALS_BY_QUARTER_AND_CURRENCY_SQL.format(amounts=amounts_sql)
        report_df = query_warehouse(
            statement, role, domain_cls, stores[domain_cls], stores[General], data_dir
        )
        report_dfs.append(report_df.select(lit(domain_cls.name).alias("domain"), "*"))
    return reduce(DataFrame.union, report_dfs)
