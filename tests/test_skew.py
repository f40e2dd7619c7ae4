"""Test that operators return correct results and balanced partitions when one key has a third of the rows."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, spark_partition_id

from martloom.operators.history import CloseOn, build_scd2_history, with_change_hash
from martloom.operators.intervals import interval_lookup
from martloom.operators.latest import latest_per_key
from martloom.operators.lookup import lookup_dimension
from martloom.operators.numbering import with_surrogate_key
from martloom.operators.skew import (
    HOT_KEY_ROWS_CONF,
    NO_HOT_KEYS,
    find_hot_keys,
    probe_keys,
)
from martloom.plans.workforce.models import Workforce
from martloom.session import setting
from tests.support import to_multiset, make_df, get_formatted_plan

ROW_COUNT = 12_000


@pytest.fixture(autouse=True)
def shuffled_into_eight(spark):
    with (
        setting(spark, HOT_KEY_ROWS_CONF, "200"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        yield


def make_skewed_df(spark, hot_value: str = "'hot'") -> DataFrame:
    return spark.range(ROW_COUNT).selectExpr(
        "id", f"if(id % 3 = 0, {hot_value}, string(id div 6)) as key"
    )


def largest_partition_share(df: DataFrame) -> float:
    sizes = to_multiset(
        df.select("*", spark_partition_id().alias("task"))
        .toArrow()["task"]
        .to_numpy()
        .reshape(-1, 1)
    )
    return max(sizes.values()) / sum(sizes.values())


@pytest.mark.parametrize("hot_value", ["'hot'", "null"])
def test_detects_only_the_hot_key(spark, hot_value):
    df = make_skewed_df(spark, hot_value)
    normal_df, hot_df = find_hot_keys(df, "key").split(df, "key")
    assert (normal_df.count(), hot_df.count()) == (2 * ROW_COUNT / 3, ROW_COUNT / 3)


@pytest.mark.parametrize("hot_value", ["'hot'", "null"])
def test_lookup_distributes_hot_key_across_partitions(spark, hot_value):
    facts = make_skewed_df(spark, hot_value)
    dimension = (
        facts.select("key")
        .distinct()
        .withColumn("name", concat_ws("", lit("n"), "key"))
    )
    baseline_df, balanced_df = (
        lookup_dimension(facts, dimension, "key", hot=hot)
        for hot in (NO_HOT_KEYS, None)
    )
    assert to_multiset(balanced_df) == to_multiset(baseline_df)
    assert (
        largest_partition_share(balanced_df)
        < 0.2
        < 1 / 3
        < largest_partition_share(baseline_df)
    )


def test_interval_lookup_distributes_hot_key_with_skewed_dates(spark):
    events = make_skewed_df(spark).withColumn(
        "day", expr("date_from_unix_date(if(id % 2 = 0, 700, int(id % 2500) - 100))")
    )
    intervals = spark.range(500).selectExpr(
        "if(id < 400, 'hot', string(id)) as key",
        "date_from_unix_date(int(id * 5)) as first_day",
        "date_from_unix_date(int(id * 5 + if(id < 399, id % 5, 1000))) as last_day",
        "id as span",
    )
    baseline_df, balanced_df = (
        interval_lookup(events, intervals, "key", "day", hot=hot, long=hot)
        for hot in (NO_HOT_KEYS, None)
    )
    assert (
        to_multiset(balanced_df) == to_multiset(baseline_df)
        and balanced_df.count() == ROW_COUNT
    )
    assert largest_partition_share(balanced_df) < 0.2


@pytest.mark.parametrize("close_on", CloseOn)
@pytest.mark.parametrize("seconds", ["id % 1000", "int(null)"])
def test_scd2_history_distributes_hot_key_even_with_tied_timestamps(
    spark, close_on, seconds
):
    records = make_skewed_df(spark).selectExpr(
        "key",
        "string(id div 7) as value",
        f"timestamp_ntz '2024-01-01' + make_dt_interval(0, 0, 0, {seconds}) as src_updated_at",
        "cast(null as timestamp_ntz) as load_ts",
        "'x' as raw_row_id",
        "id as raw_sk",
    )
    baseline_df, balanced_df = (
        build_scd2_history(
            with_change_hash(records, ["value"]), "key", close_on, hot=hot
        )
        for hot in (NO_HOT_KEYS, None)
    )
    assert to_multiset(balanced_df) == to_multiset(baseline_df)
    assert (
        largest_partition_share(balanced_df)
        < 0.22
        < 1 / 3
        < largest_partition_share(baseline_df)
    )


def test_latest_per_key_deduplicates_before_shuffle(spark):
    assert "row_number(), 1, Partial" in get_formatted_plan(
        latest_per_key(make_skewed_df(spark), ["key"], ["id"])
    )


def test_surrogate_keys_are_dense_and_ordered_across_partitions(spark):
    names_df = spark.range(ROW_COUNT).selectExpr(
        "if(id = 77, null, md5(string(id))) as name"
    )
    keyed_df = with_surrogate_key(names_df, ["name"], "number")
    sorted_names = sorted(
        (name for (name,) in names_df.collect()), key=lambda name: (name is None, name)
    )
    assert sorted(map(tuple, keyed_df.collect())) == list(enumerate(sorted_names, 1))
    assert largest_partition_share(keyed_df) < 0.2


def test_split_handles_large_number_of_hot_keys(spark):
    df = spark.range(1_500_000).selectExpr("id % 1500 as key")
    normal_df, _ = find_hot_keys(df, "key").split(df, "key")
    assert normal_df.isEmpty()


def test_interval_lookup_distributes_key_with_many_intervals_and_few_events(spark):
    events = spark.range(ROW_COUNT).selectExpr(
        "id div 100 as key", "date_from_unix_date(int(id)) as day"
    )
    date_exprs = [
        "date_from_unix_date(int(id)) as first_day",
        "date_from_unix_date(int(id)) as last_day",
    ]
    joined = interval_lookup(
        events,
        spark.range(3000).selectExpr("0L as key", "id as span", *date_exprs),
        "key",
        "day",
    )
    key_rows = [
        row
        for row in joined.withColumn("task", spark_partition_id()).collect()
        if row.key == 0
    ]
    assert not find_hot_keys(events, "key") and sorted(
        row.span for row in key_rows
    ) == list(range(100))
    assert len({row.task for row in key_rows}) > 4


def test_static_columns_are_joined_for_interval_gaps_and_null_dates(spark):
    def to_date_expr(column: str) -> str:
        return f"date_from_unix_date({column}) as {column}"

    events = [
        (key, day)
        for key in ("dated", "both", "timeless", None)
        for day in (None, 1, 3, 5, 7, 9)
    ]
    intervals = [
        (key, start, start + 1, f"from {start}")
        for key in ("dated", "both")
        for start in (2, 6)
    ]
    joined = interval_lookup(
        make_df(spark, "key string, day int", events).selectExpr(
            "key", "day as number", to_date_expr("day")
        ),
        make_df(
            spark, "key string, first_day int, last_day int, name string", intervals
        ).selectExpr(
            "key", "name", to_date_expr("first_day"), to_date_expr("last_day")
        ),
        "key",
        "day",
        timeless=make_df(
            spark, "key string, code int", [("both", 1), ("timeless", 2), (None, 3)]
        ),
    )
    names = {3: "from 2", 7: "from 6"}
    codes = {"both": 1, "timeless": 2}
    expected = [
        (key, day, names.get(day) if key in ("dated", "both") else None, codes.get(key))
        for key, day in events
    ]
    assert to_multiset(joined.select("key", "number", "name", "code")) == to_multiset(
        expected
    )


def test_job_fact_samples_each_source_once_and_joins_each_dimension_once(
    spark, small_dir, monkeypatch
):
    sampled_files = []

    def sample_spy(df, key_specs):
        sampled_files.extend(df.inputFiles())
        return probe_keys(df, key_specs)

    for module in ("plans.domain", "operators.skew", "operators.intervals"):
        monkeypatch.setattr(f"martloom.{module}.probe_keys", sample_spy)
    plan = get_formatted_plan(
        Workforce.from_folder(spark, small_dir).f_employee_job_history
    )
    assert len(sampled_files) == len(set(sampled_files)) == 4
    join_keys = re.findall(r"SortMergeJoin.*\nLeft keys \[\d\]: \[(\w+)", plan)
    assert join_keys.count("department_id") == join_keys.count("job_id") == 1


def test_open_job_spells_deduplicates_before_shuffle_with_single_scan(spark, small_dir):
    plan = get_formatted_plan(Workforce.from_folder(spark, small_dir).open_job_spells)
    assert "row_number(), 1, Partial" in plan and plan.count("ReadSchema") == 1
