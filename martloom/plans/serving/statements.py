"""Run user SQL against raw tables and models with role-based data masking."""

import re

from pyspark.sql import DataFrame

from martloom.plans.domain import Domain
from martloom.plans.general.models import General
from martloom.plans.workforce.policy import access_of
from martloom.session import setting
from martloom.sources.store import Store


def run_sql(statement: str, role: str, *domains: Domain) -> DataFrame:
    """Run a query against the raw tables and models of ``domains`` and return the result.

    Every role uses the same table names. Masking is applied in the underlying views, so filters, joins,
    aggregations and sorts see only masked values, and an unknown role sees no personal data. Commands and
    direct file reads are rejected, and the temp views are dropped so they cannot leak to the next user.
    """
    spark = domains[0].spark
    tokens = set(re.findall(r"\w+", statement.lower()))
    spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    views = []
    try:
        for domain in domains:
            views += domain.register_views(access_of(role), only=tokens)
        with setting(spark, "spark.sql.runSQLOnFiles", "false"):
            return spark.sql(statement)
    finally:
        for view in views:
            spark.catalog.dropTempView(view)


def query_warehouse(
    statement: str,
    role: str,
    domain_cls: type[Domain],
    domain_store: Store,
    shared_store: Store,
    data_dir: str,
) -> DataFrame:
    """Call ``run_sql`` on the domain published in ``domain_store`` and the calendar and countries in ``shared_store``.

    ``data_dir`` holds the input tables. A domain that the statement does not reference need not be published.
    """
    domains = [domain_cls.published(domain_store.current(), data_dir)]
    if domain_cls is not General and not set(
        re.findall(r"\w+", statement.lower())
    ).isdisjoint(General.names()):
        domains.append(General.published(shared_store.current(), data_dir))
    return run_sql(statement, role, *domains)
