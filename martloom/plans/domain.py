"""Base class for business domains, which build named models from raw feeds."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import cache, partial
from threading import Lock
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from martloom.defaults import AS_OF
from martloom.functions.dates import loaded_before
from martloom.operators.intervals import long_history_threshold
from martloom.operators.masking import AccessLevel, PiiTag, mask, tag_columns
from martloom.operators.reductions import Reduction, Scd2History
from martloom.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    fits_one_task,
    hot_key_threshold,
    probe_keys,
)
from martloom.session import run_concurrently
from martloom.sources.raw import raw_table, read_raw
from martloom.sources.store import NotFound, Version


def select_business_columns(staged_df: DataFrame) -> DataFrame:
    """Drop the audit columns from a deduplicated table and rename ``active_flag`` to ``is_active``."""
    audit_columns = ("raw_sk", "raw_row_id", "src_updated_at", "load_ts")
    return staged_df.drop(*audit_columns).withColumnRenamed("active_flag", "is_active")


class Domain:
    """A business domain whose models are cached properties that build a DataFrame on first access.

    A model is computed from the raw feeds until ``use_stored`` replaces it with a stored table.
    Downstream models built after that read the stored table.
    """

    name: ClassVar[str]
    feeds: ClassVar[Mapping[str, Reduction]]
    references: ClassVar[Mapping[str, tuple[str, ...]]] = {}
    """The join key columns of each feed, other than its leading key."""
    staging: ClassVar[tuple[str, ...]]
    mart_waves: ClassVar[tuple[tuple[str, ...], ...]]
    """Marts grouped into waves, in write order. Marts in the same wave do not depend on each other."""
    mart_feeds: ClassVar[Mapping[str, tuple[str, ...]]]
    """The upstream feeds of each mart."""
    row_for_row: ClassVar[Mapping[str, str]] = {}
    """Maps a mart to the feed whose new rows affect only the mart rows with the same key."""
    reports: ClassVar[tuple[str, ...]]
    sorted_by_personal_data: ClassVar[tuple[str, ...]] = ()
    """Reports that must be re-sorted after masking so that their row order does not leak PII."""
    freshness: ClassVar[str]
    """The maximum lag between the feeds and the marts when a streaming job maintains them."""

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        as_of: date = AS_OF,
    ):
        self.spark = spark
        self.as_of = as_of
        self.raw = cache(read_table)
        self.stored_marts: set[str] = set()
        self._staged: dict[str, DataFrame] = {}
        self._materialized: set[str] = set()
        self._probes: dict[str, dict[tuple[str, int], HotKeys]] = {}
        self._probing = {feed: Lock() for feed in self.feeds}

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        as_of: date = AS_OF,
        verify: bool = False,
    ) -> Self:
        """Create the domain from the raw tables in ``data_dir``; ``verify`` validates each schema on read."""
        return cls(spark, partial(read_raw, spark, data_dir, verify=verify), as_of)

    @classmethod
    def from_store(
        cls, version: Version, data_dir: str | None, as_of: date = AS_OF
    ) -> Self:
        """Create the domain from the files in ``data_dir``, if given, and the rows loaded into ``version``."""
        return cls(version.store.spark, partial(raw_table, version, data_dir), as_of)

    @classmethod
    def published(cls, version: Version, data_dir: str | None) -> Self:
        """Create a domain whose reports read the marts of a single published refresh."""
        if "as_of" not in version.notes:
            raise NotFound(f"No marts are published under {version.store.root}")
        return cls.from_store(
            version, data_dir, date.fromisoformat(version.notes["as_of"])
        ).use_stored(version)

    @classmethod
    def from_staged(
        cls,
        spark: SparkSession,
        staged_feeds: Mapping[str, DataFrame],
        as_of: date = AS_OF,
    ) -> Self:
        """Create the domain from feeds that are already staged, such as those maintained by merges."""
        domain = cls(spark, staged_feeds.__getitem__, as_of)
        domain._staged.update(staged_feeds)
        domain._materialized.update(staged_feeds)
        return domain

    @classmethod
    def marts(cls) -> tuple[str, ...]:
        return tuple(mart for wave in cls.mart_waves for mart in wave)

    @classmethod
    def marts_without(cls, feeds: Collection[str]) -> list[str]:
        """Return the marts that do not depend on any of the given feeds."""
        return [
            mart
            for mart, upstream_feeds in cls.mart_feeds.items()
            if set(feeds).isdisjoint(upstream_feeds)
        ]

    @classmethod
    def layers(cls) -> dict[str, str]:
        """Map each model to its layer: ``stg`` for staging, ``dm`` for marts and ``rpt`` for reports."""
        models_by_layer = {"stg": cls.staging, "dm": cls.marts(), "rpt": cls.reports}
        return {
            model: layer
            for layer, models in models_by_layer.items()
            for model in models
        }

    @classmethod
    def names(cls) -> list[str]:
        """Return the names of all queryable raw feeds and models."""
        return [*cls.feeds, *cls.layers()]

    def known_before(self, cutoff: date) -> Self:
        """Return a point-in-time view of the domain with only the rows loaded before ``cutoff``."""
        return type(self)(
            self.spark,
            lambda table: self.raw(table).where(loaded_before(cutoff)),
            self.as_of,
        )

    def cleaned(self, feed: str) -> DataFrame:
        """Return a feed after cleaning but before deduplication."""
        return self.feeds[feed].prepare(self.raw(feed))

    def staged(self, feed: str) -> DataFrame:
        """Return a feed reduced to its latest record per key or to its SCD2 history."""
        if feed not in self._staged:
            reduction = self.feeds[feed]
            hot_keys = (
                self.hot(feed, reduction.key) if reduction.clustered else NO_HOT_KEYS
            )
            self._staged[feed] = reduction.build(self.raw(feed), hot_keys)
        return self._staged[feed]

    def _probe(self, feed: str) -> dict[tuple[str, int], HotKeys]:
        """Sample a feed's hot keys for every required column and threshold in one scan, and cache them."""
        with self._probing[feed]:
            if feed not in self._probes:
                key = self.feeds[feed].key
                thresholds = [
                    (column, hot_key_threshold(self.spark))
                    for column in (key, *self.references.get(feed, ()))
                ]
                if isinstance(self.feeds[feed], Scd2History):
                    thresholds.append((key, long_history_threshold(self.spark)))
                self._probes[feed] = dict(
                    zip(thresholds, probe_keys(self.raw(feed), thresholds), strict=True)
                )
            return self._probes[feed]

    def hot(self, feed: str, column: str) -> HotKeys:
        """Return the hot keys in a feed's leading key column or in one of its ``references`` columns."""
        return (
            NO_HOT_KEYS
            if fits_one_task(self.raw(feed))
            else self._probe(feed)[column, hot_key_threshold(self.spark)]
        )

    def long_histories(self, history_feed: str, event_feed: str) -> HotKeys:
        """Return the keys of ``history_feed`` with enough versions to skew an interval join with ``event_feed``."""
        if fits_one_task(self.raw(history_feed)) and fits_one_task(
            self.raw(event_feed)
        ):
            return NO_HOT_KEYS
        return self._probe(history_feed)[
            self.feeds[history_feed].key, long_history_threshold(self.spark)
        ]

    def set_up(self, *names: str) -> None:
        """Build staged feeds and properties concurrently, since building one may trigger Spark jobs."""

        def build(name: str) -> DataFrame:
            return self.staged(name) if name in self.feeds else getattr(self, name)

        missing = [
            name
            for name in dict.fromkeys(names)
            if name not in self._staged and name not in vars(self)
        ]
        run_concurrently(self.spark, build, missing)

    def share_inputs(self) -> None:
        """Materialize the inputs shared by several marts so that they are computed only once."""

    def take_over(self, other: Self, feeds: Collection[str]) -> None:
        """Reuse results ``other`` materialized from these feeds alone. The feeds must be identical in both domains."""
        for feed in other._materialized.intersection(feeds):
            self._staged[feed] = other._staged[feed]
            self._materialized.add(feed)

    def tags(self, model: str) -> Mapping[str, PiiTag]:
        """Return a model's PII tags, keyed by column name."""
        return {}

    def model(self, name: str, access: AccessLevel = AccessLevel.FULL) -> DataFrame:
        """Return a model or raw feed by name, with its PII columns tagged and masked for ``access``."""
        if name not in self.names():
            raise NotFound(f"The {self.name} domain has no model {name!r}")
        df = self.raw(name) if name in self.feeds else getattr(self, name)
        masked_df = mask(tag_columns(df, self.tags(name)), access)
        order_leaks_pii = (
            access is not AccessLevel.FULL and name in self.sorted_by_personal_data
        )
        return masked_df.orderBy(masked_df.columns) if order_leaks_pii else masked_df

    def use_stored(self, version: Version, *marts: str) -> Self:
        """Read the given marts (all by default) from ``version`` instead of computing them."""
        for mart in marts or self.marts():
            setattr(self, mart, version.read(mart))
            self.stored_marts.add(mart)
        return self

    def register_views(
        self,
        access: AccessLevel = AccessLevel.FULL,
        only: Collection[str] | None = None,
    ) -> list[str]:
        """Register the raw feeds and models as temp views and return the view names.

        Building a staging model over large feeds triggers Spark jobs; pass ``only`` to skip unneeded views.
        """
        if only is None:
            self.set_up(*self.feeds)
        names = [name for name in self.names() if only is None or name in only]
        for name, model_df in zip(
            names,
            run_concurrently(self.spark, partial(self.model, access=access), names),
        ):
            model_df.createOrReplaceTempView(name)
        return names
