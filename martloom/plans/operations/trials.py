"""Load a delivery of typed rows into a sandbox and diff the resulting marts."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from martloom.operators.lookup import null_safe_join
from martloom.operators.skew import fits_one_task
from martloom.plans.domain import Domain
from martloom.plans.refresh import store_marts
from martloom.sources.deliveries import load_rows
from martloom.sources.raw import reserve_identities
from martloom.sources.scratch import materialize_to_parquet, releasing_scratch
from martloom.sources.store import Store, Version

_BITMAP_BITS = 2**26


def run_sandbox_load(
    domain_cls: type[Domain],
    base_store: Store,
    sandbox: str,
    delivery: Mapping[str, DataFrame],
    data_dir: str | None,
    as_of: date,
    base_domain: Domain | None = None,
) -> Version:
    """Load typed rows per raw table into a sandbox of ``base_store`` and publish them with the refreshed marts.

    ``data_dir`` holds the input tables, if the store has any. The base store is not modified, and the
    load is idempotent. ``base_domain`` is the domain that just built the base store's marts; pass it only
    if its scratch data still exists. Its intermediate results are reused for feeds unchanged in the sandbox.
    """

    def get_feed_paths(store_version: Version, feed: str) -> list[str]:
        return [
            store_version.store.locate(name) for name in store_version.folders(feed)
        ]

    base_version = base_store.current()
    version = base_store.sandbox(sandbox).current()
    with releasing_scratch(base_store.spark):
        if data_dir:
            reserve_identities(version, data_dir, delivery)
        load_rows(version, delivery)
        domain = domain_cls.from_store(version, data_dir, as_of)
        if base_domain:
            domain.take_over(
                base_domain,
                [
                    feed
                    for feed in domain_cls.feeds
                    if get_feed_paths(version, feed)
                    == get_feed_paths(base_version, feed)
                ],
            )
        store_marts(domain, version)
    version.publish()
    return version


def _prefilter_diff_candidates(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> list[DataFrame]:
    """Drop most unchanged rows from both DataFrames, at the cost of shuffling one digest per row.

    The keys of digests found on only one side are hashed into a fixed-size bitmap, which is broadcast.
    """
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    hash_inputs = [*keys, *compare_cols, *map(isnull, [*keys, *compare_cols])]
    digest_cols = {f"half_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)}
    bucketed_dfs = [
        df.withColumn("_bit", pmod(xxhash64(*keys), lit(_BITMAP_BITS)))
        for df in (before_df, after_df)
    ]
    old_digests_df, new_digests_df = (
        df.withColumns(digest_cols).select(
            "_bit", *digest_cols, lit(side).alias("side")
        )
        for side, df in enumerate(bucketed_dfs, 1)
    )
    digest_sides_df = (
        old_digests_df.union(new_digests_df)
        .repartition("_bit")
        .groupBy("_bit", *digest_cols)
        .agg(bit_or("side").alias("sides"))
    )
    page_index, word_index, bit_mask = map(
        expr,
        ("_bit div 4096", "tinyint(_bit div 64 % 64)", "shiftleft(1L, int(_bit % 64))"),
    )
    bitmap_words_df = (
        digest_sides_df.where("sides < 3")
        .groupBy(page_index.alias("_page"), word_index.alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
    )
    bitmap_pages_df = materialize_to_parquet(
        bitmap_words_df.groupBy("_page").agg(
            expr("map_from_entries(collect_list((word, bits))) as _words")
        )
    )
    is_bit_set = (page_index == col("_page")) & (
        try_element_at("_words", word_index).bitwiseAND(bit_mask) != 0
    )
    return [
        df.join(broadcast(bitmap_pages_df), is_bit_set, "semi").drop("_bit")
        for df in bucketed_dfs
    ]


def diff_mart_rows(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``keys``, ``change_type`` and ``changed_columns`` of rows that differ between two mart versions.

    Surrogate keys are excluded from the comparison, since renumbering does not change a row's content.
    In large marts with a flat schema, a row with the same 128-bit digest in both versions is treated as
    unchanged and is not shuffled. All other rows are compared column by column.
    """
    compare_cols = sorted(
        name
        for name in before_df.columns
        if name not in keys and not name.endswith("_key")
    )
    if not fits_one_task(after_df) and all(
        isinstance(field.dataType, AtomicType) for field in after_df.schema
    ):
        before_df, after_df = _prefilter_diff_candidates(
            before_df, after_df, keys, compare_cols
        )
    values_struct = struct(*compare_cols)
    old_df = before_df.select(*keys, values_struct.alias("old"))
    new_df = after_df.select(*keys, values_struct.alias("new"))
    changed_name_exprs = [
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in compare_cols
    ]
    change_type = expr(
        "case when old is null then 'added' when new is null then 'removed' else 'changed' end"
    )
    return (
        null_safe_join(old_df, new_df, keys, "full")
        .where("old is distinct from new")
        .withColumn("change_type", change_type)
        .withColumn(
            "changed_columns",
            when(col("change_type") == "changed", concat_ws(",", *changed_name_exprs)),
        )
        .drop("old", "new")
    )
