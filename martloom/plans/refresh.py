"""Rebuild a domain's marts and publish them as a single version."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martloom.defaults import AS_OF
from martloom.plans.domain import Domain
from martloom.session import run_concurrently
from martloom.sources.scratch import new_scratch_path, releasing_scratch
from martloom.sources.store import Store, Version

MARTS_FROM_STAGING_KEY = "marts from staging"
"""Version metadata key for whether the marts match the stored staging tables, so a stream can update or reuse them."""


def store_marts(
    domain: Domain,
    version: Version,
    keep: Collection[str] = (),
    on_stored: Callable[[str], None] = lambda mart: None,
) -> None:
    """Write the domain's marts into ``version``, dimensions before the facts that depend on them.

    Marts in ``keep`` are already up to date in ``version`` and are only read. Nothing is visible
    until the caller publishes, which matters because a refresh renumbers the surrogate keys.
    """

    def write_mart(mart: str) -> None:
        version.replace(mart, domain.model(mart))
        domain.use_stored(version, mart)
        on_stored(mart)

    # Open every feed first to fail fast on a schema mismatch.
    run_concurrently(domain.spark, domain.raw, domain.feeds)
    for mart in keep:
        domain.use_stored(version, mart)
    if set(domain.marts()) - set(keep):
        domain.share_inputs()
    for mart_group in domain.mart_waves:
        run_concurrently(
            domain.spark, write_mart, [mart for mart in mart_group if mart not in keep]
        )
    version.notes |= {"as_of": domain.as_of.isoformat(), MARTS_FROM_STAGING_KEY: False}


def publish_mart(
    domain_cls: type[Domain],
    mart: str,
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish a single mart under ``output_root`` as a full overwrite and return the stored table."""
    with releasing_scratch(spark):
        mart_df = domain_cls.from_folder(spark, data_dir, as_of, verify=True).model(
            mart
        )
        return Store(spark, output_root or new_scratch_path(spark, mart)).save(
            mart, mart_df
        )


def refresh_domain(domain: Domain, store: Store) -> None:
    """Replace all marts of ``domain`` in ``store``. Its reports then read from the stored marts."""
    version = store.current()
    store_marts(domain, version)
    version.publish()
