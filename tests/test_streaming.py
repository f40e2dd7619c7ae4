"""Tests for stream recovery after restarts, failures and replays, and for merging late-arriving data."""

import time
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from martloom.plans.finance.models import ACCOUNTS, BUDGET_ITEMS, COST_CENTERS, Finance
from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.staging import EMPLOYEES, JOB_EVENTS, history_view
from martloom.sources.store import Version
from martloom.streaming.feeds import backfill_feed, read_feed
from martloom.streaming.marts import maintain_marts
from martloom.streaming.tables import maintain_load_monitor, maintain_table
from tests.support import (
    to_multiset,
    write_feed_file,
    get_formatted_plan,
    list_scratch_files,
)


def test_late_arriving_change_promotes_dropped_duplicate_to_scd2_version(
    spark, store, tmp_path
):
    def ingest_and_read(*records):
        rows = [
            {
                "raw_sk": day,
                "employee_id": "P1",
                "first_name": name,
                "src_updated_at": datetime(2024, 1, day),
            }
            for name, day in records
        ]
        write_feed_file(tmp_path, EMPLOYEES, rows)
        maintain_table(
            read_feed(spark, str(tmp_path), EMPLOYEES),
            store,
            "history",
            Workforce.feeds[EMPLOYEES],
        )
        return to_multiset(
            history_view(store.read("history")).selectExpr(
                "first_name", "day(valid_from)", "is_current"
            )
        )

    assert ingest_and_read(("A", 1), ("A", 5)) == to_multiset([("A", 1, False)])
    assert (
        ingest_and_read(("B", 3))
        == ingest_and_read(("A", 5))
        == to_multiset([("A", 1, False), ("B", 3, False), ("A", 5, True)])
    )


@pytest.mark.parametrize("fails_after_publishing", [False, True])
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, store, tmp_path, monkeypatch, fails_after_publishing
):
    for _ in range(3):
        write_feed_file(tmp_path, JOB_EVENTS, [{"load_ts": datetime(2024, 1, 1)}] * 10)
    original_publish = Version.publish

    def fail_in_second_batch(version, **metadata):
        is_second_batch = version.number == 1
        if fails_after_publishing or not is_second_batch:
            original_publish(version, **metadata)
        if is_second_batch:
            raise OSError("a failure made up for the test")

    feed = read_feed(spark, str(tmp_path), JOB_EVENTS, files_per_batch=1)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Version, "publish", fail_in_second_batch)
        maintain_load_monitor(feed, store, "loads")
    assert store.read("loads").first().row_count == (
        20 if fails_after_publishing else 10
    )
    maintain_load_monitor(feed, store, "loads")
    assert store.read("loads").first().row_count == 30


def test_backfill_runs_in_multiple_micro_batches(spark, store, messy_dir):
    query = maintain_load_monitor(
        backfill_feed(spark, messy_dir, JOB_EVENTS, batches=4), store, "loads"
    )
    assert [progress.batchId for progress in query.recentProgress] == [0, 1, 2, 3]


def test_backfill_streams_in_place_when_table_has_enough_files(spark, store, tmp_path):
    for _ in range(4):
        write_feed_file(tmp_path, JOB_EVENTS, [{}])
    query = maintain_load_monitor(
        backfill_feed(spark, str(tmp_path), JOB_EVENTS, batches=2), store, "loads"
    )
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2]
    assert str(tmp_path) in query.lastProgress.sources[0].description


def test_running_stream_writes_only_affected_mart_rows(spark, store, tmp_path):
    def write_and_await_publish(table: str, rows: list[dict]) -> Version:
        deadline = time.monotonic() + 180
        start_version = store.current().number
        write_feed_file(tmp_path, table, rows)
        while (
            store.current().number == start_version
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        return store.current()

    write_feed_file(
        tmp_path, COST_CENTERS, [{"cost_center_id": "K1", "division": "North"}]
    )
    write_feed_file(tmp_path, ACCOUNTS, [])
    write_feed_file(
        tmp_path,
        BUDGET_ITEMS,
        [
            {"budget_id": budget_id, "cost_center_id": "K9"}
            for budget_id in ("B1", "B2", None)
        ],
    )
    feeds = {feed: read_feed(spark, str(tmp_path), feed) for feed in Finance.feeds}
    query = maintain_marts(
        Finance, feeds, store, as_of=date(2024, 1, 1), freshness="1 second"
    )
    try:
        v1 = store.current()
        v2 = write_and_await_publish(
            BUDGET_ITEMS, [{"raw_sk": 9, "budget_id": None, "cost_center_id": "K1"}]
        )
        v3 = write_and_await_publish(
            COST_CENTERS, [{"raw_sk": 9, "cost_center_id": "K9", "division": "South"}]
        )
    finally:
        query.stop()
    facts = [
        version.read("f_budget_variance").orderBy("budget_id").collect()
        for version in (v1, v2, v3)
    ]
    divisions = [[row.division for row in rows] for rows in facts]
    assert divisions == [
        [None, None, None],
        ["North", None, None],
        ["North", "South", "South"],
    ]
    assert v2.tables["d_cost_center"] == v1.tables["d_cost_center"]
    assert (
        v2.appended_since("f_budget_variance", v1.folders("f_budget_variance")).count()
        == 1
    )


@pytest.mark.parametrize("deliveries_before_the_snapshot", [0, 1])
def test_streams_reprocess_data_rolled_back_by_restore(
    spark, store, tmp_path, deliveries_before_the_snapshot
):
    def write_and_ingest(day: int) -> None:
        record = {
            "raw_sk": day,
            "employee_id": "P1",
            "first_name": "AB"[day % 2],
            "load_ts": datetime(2024, 1, day),
        }
        write_feed_file(tmp_path, EMPLOYEES, [record])
        feed = read_feed(spark, str(tmp_path), EMPLOYEES)
        maintain_load_monitor(feed, store, "loads")
        maintain_table(feed, store, "history", Workforce.feeds[EMPLOYEES])

    store.current().publish()
    for day in (1, 2):
        if day == deliveries_before_the_snapshot + 1:
            store.snapshot("before")
        write_and_ingest(day)
    store.restore("before")
    write_and_ingest(3)
    assert [row.row_count for row in store.read("loads").collect()] == [1, 1, 1]
    history_df = store.read("history").select("raw_sk", "is_current")
    assert to_multiset(history_df) == to_multiset([(1, False), (2, False), (3, True)])


def test_stream_fails_without_publishing_when_checkpoint_is_ahead_of_tables(
    spark, store, tmp_path
):
    def write_and_ingest() -> None:
        write_feed_file(tmp_path, JOB_EVENTS, [{}])
        maintain_load_monitor(
            read_feed(spark, str(tmp_path), JOB_EVENTS), store, "loads"
        )

    write_and_ingest()
    stale_version = store.current()
    write_and_ingest()
    Version(
        store, store.current().number, stale_version.tables, stale_version.notes
    ).publish()
    with pytest.raises(StreamingQueryException, match="ahead of the tables"):
        write_and_ingest()
    assert store.read("loads").first().row_count == 1


def test_batches_are_read_once_and_never_cached(spark, store, tmp_path, monkeypatch):
    def capture_plan_and_write(version, table, df):
        plans.append(get_formatted_plan(df))
        return original_write(version, table, df)

    for feed in (*Finance.feeds, JOB_EVENTS):
        write_feed_file(tmp_path, feed, [{}] * 4)
    feeds = {feed: read_feed(spark, str(tmp_path), feed) for feed in Finance.feeds}
    plans = []
    original_write = Version._write
    files_before = list_scratch_files(spark)
    monkeypatch.setattr(Version, "_write", capture_plan_and_write)
    marts_query = maintain_marts(Finance, feeds, store, drain=True)
    monitor_query = maintain_load_monitor(
        read_feed(spark, str(tmp_path), JOB_EVENTS), store, "loads"
    )
    assert plans and not any("InMemoryRelation" in plan for plan in plans)
    assert (
        marts_query.lastProgress.numInputRows,
        monitor_query.lastProgress.numInputRows,
    ) == (12, 4)
    assert (
        store.read("f_budget_variance").count(),
        store.read("loads").first().row_count,
    ) == (1, 4)
    assert list_scratch_files(spark) <= files_before


def test_backlog_is_not_published_when_a_file_is_missing_a_column(
    spark, store, tmp_path
):
    for feed in Finance.feeds:
        write_feed_file(
            tmp_path, feed, [{}], without="division" if feed == COST_CENTERS else ""
        )
    feeds = {feed: read_feed(spark, str(tmp_path), feed) for feed in Finance.feeds}
    with pytest.raises(StreamingQueryException, match="division is"):
        maintain_marts(Finance, feeds, store, drain=True)
    assert store.current().number == 0
