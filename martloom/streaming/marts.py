"""Refresh all marts of a domain from its streaming feeds.

A single query reads every feed and appends each micro-batch to a backlog table. A refresh merges the
backlog, and any rows that loads have appended since the last refresh, into the staging tables. It then
updates the marts that depend on the changed feeds. A mart with one row per feed key is upserted
incrementally. The others are fully rebuilt, because their surrogate keys are rank-based.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from martloom.plans.domain import Domain
from martloom.plans.refresh import MARTS_FROM_STAGING_KEY, store_marts
from martloom.session import run_concurrently
from martloom.sources.merge import merge_into
from martloom.sources.raw import exclude_imported_rows
from martloom.sources.schemas import SCHEMAS
from martloom.sources.scratch import materialize_to_parquet, releasing_scratch
from martloom.sources.store import Store, Version, empty_table
from martloom.streaming.feeds import ORIGIN_COLUMN
from martloom.streaming.sink import write_stream_to_store

BACKLOG_TABLE = "backlog"

_MERGED_LOADS_KEY = "merged loads"


def staging_table_name(feed: str) -> str:
    return f"{feed.removesuffix('_raw')}_staged"


def _get_unmerged_rows(
    domain_cls: type[Domain], version: Version
) -> dict[str, DataFrame]:
    """Return the rows not yet merged into staging, for each feed that has new rows or no staging table yet."""
    spark = version.store.spark
    dfs_by_feed = {feed: [] for feed in domain_cls.feeds}
    if BACKLOG_TABLE in version:
        backlog_df = version.read(BACKLOG_TABLE)
        for (feed,) in backlog_df.select("feed").distinct().collect():
            dfs_by_feed[feed].append(
                backlog_df.where(col("feed") == feed).select(f"{feed}.*")
            )
    for feed in domain_cls.feeds:
        merged_folders = version.notes.get(_MERGED_LOADS_KEY, {}).get(feed, [])
        if version.folders(feed) != merged_folders:
            dfs_by_feed[feed].append(
                exclude_imported_rows(
                    feed, version.appended_since(feed, merged_folders)
                )
            )
        if not dfs_by_feed[feed] and staging_table_name(feed) not in version:
            dfs_by_feed[feed].append(empty_table(spark, SCHEMAS[feed]))
    return {
        feed: reduce(DataFrame.unionByName, dfs)
        for feed, dfs in dfs_by_feed.items()
        if dfs
    }


def _refresh_staging_and_marts(
    domain_cls: type[Domain], version: Version, as_of: date
) -> bool:
    """Refresh the staging tables and marts. Return whether there was anything to process."""
    spark = version.store.spark
    unmerged = _get_unmerged_rows(domain_cls, version)
    if not unmerged and BACKLOG_TABLE not in version:
        return False
    run_concurrently(
        spark,
        lambda feed: merge_into(
            version, staging_table_name(feed), domain_cls.feeds[feed], unmerged[feed]
        ),
        unmerged,
    )
    version.tables.pop(BACKLOG_TABLE, None)
    version.notes[_MERGED_LOADS_KEY] = {
        feed: version.folders(feed) for feed in domain_cls.feeds
    }

    staged_dfs = {
        feed: version.read(staging_table_name(feed)) for feed in domain_cls.feeds
    }
    up_to_date_marts = []
    if (
        version.notes.get(MARTS_FROM_STAGING_KEY)
        and version.notes["as_of"] == as_of.isoformat()
    ):
        up_to_date_marts = domain_cls.marts_without(unmerged)
        for mart, feed in domain_cls.row_for_row.items():
            if unmerged.keys() & set(domain_cls.mart_feeds[mart]) == {feed}:
                key = domain_cls.feeds[feed].key
                changed_df = materialize_to_parquet(
                    version.read(
                        staging_table_name(feed), only=unmerged[feed].select(key)
                    )
                )
                incremental_domain = domain_cls.from_staged(
                    spark, staged_dfs | {feed: changed_df}, as_of
                ).use_stored(version, *up_to_date_marts)
                version.overlay(mart, incremental_domain.model(mart), [key])
                up_to_date_marts.append(mart)
    store_marts(
        domain_cls.from_staged(spark, staged_dfs, as_of), version, keep=up_to_date_marts
    )
    version.notes[MARTS_FROM_STAGING_KEY] = True
    return True


def maintain_marts(
    domain_cls: type[Domain],
    feeds: Mapping[str, DataFrame],
    store: Store,
    *,
    as_of: date | None = None,
    freshness: str | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Refresh a domain's marts from its ``feeds`` at the ``freshness`` interval, which defaults to the domain's own.

    The call first ingests all available data in micro-batches and then refreshes once, so readers never
    see marts built from a partial replay. With ``drain``, it stops after that refresh. Without ``as_of``,
    each refresh uses the date on which it runs.
    """

    def tag_feed(feed: str) -> DataFrame:
        origin_columns = [name for name in feeds[feed].columns if name == ORIGIN_COLUMN]
        return feeds[feed].select(
            lit(feed).alias("feed"),
            struct(*SCHEMAS[feed].names).alias(feed),
            *origin_columns,
        )

    def append_to_backlog(version: Version, batch_df: DataFrame) -> DataFrame:
        return version.append(BACKLOG_TABLE, batch_df)

    def refresh(version: Version, batch_df: DataFrame) -> None:
        _refresh_staging_and_marts(domain_cls, version, as_of or date.today())

    stream_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(tag_feed, domain_cls.feeds),
    )
    query = write_stream_to_store(
        stream_df,
        store,
        "marts",
        lambda version, batch_df: None,
        take_in=append_to_backlog,
    )
    with releasing_scratch(store.spark):
        if _refresh_staging_and_marts(
            domain_cls, latest_version := store.current(), as_of or date.today()
        ):
            latest_version.publish()
    if drain:
        return query
    return write_stream_to_store(
        stream_df,
        store,
        "marts",
        refresh,
        freshness or domain_cls.freshness,
        take_in=append_to_backlog,
    )
