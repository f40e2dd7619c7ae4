"""Tests for version publishing, snapshots, sandboxes, merges and raw data loads."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from martloom.plans.finance.models import BUDGET_ITEMS, Finance
from martloom.plans.general.models import QUOTES
from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.staging import EMPLOYEES
from martloom.sources.footers import SchemaMismatch
from martloom.sources.landing import (
    PROCESSED_LINES_TABLE,
    LANDING_LINES_TABLE,
    QUARANTINE_TABLE,
    load_lines,
)
from martloom.sources.merge import merge_into
from martloom.sources.raw import append_raw, conform_to_schema, read_raw
from martloom.sources.schemas import SCHEMAS
from martloom.sources.scratch import (
    materialize_to_parquet,
    reliable_checkpoint,
    releasing_scratch,
    get_checkpoint_dir,
)
from tests.support import (
    to_multiset,
    write_feed_file,
    make_df,
    get_formatted_plan,
    make_raw_df,
    list_scratch_files,
    write_tables,
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_changes_become_visible_atomically_on_publish(spark, store):
    store.save("a", spark.range(1))
    reader, writer = store.current(), store.current()
    writer.replace("a", spark.range(2))
    writer.append("b", spark.range(3))
    assert ids(store.read("a")) == [0] and "b" not in store.current()
    writer.publish()
    assert to_multiset(store.current().row_counts()) == to_multiset(
        [("a", 2), ("b", 3)]
    )
    assert ids(reader.read("a")) == [0]
    with pytest.raises(FileExistsError):
        reader.publish()


def test_current_returns_latest_version(store):
    for version_number in range(1, 20):
        store.current().publish(step=version_number)
        assert (store.current().number, store.current().notes) == (
            version_number,
            {"step": version_number},
        )


def test_snapshot_can_be_restored_repeatedly(spark, store):
    store.save("a", spark.range(1))
    store.snapshot("before")
    for _ in range(2):
        store.save("a", spark.range(5))
        store.save("b", spark.range(5))
        store.restore("before")
        assert ids(store.read("a")) == [0] and "b" not in store.current()
    with pytest.raises(FileExistsError):
        store.snapshot("before")
    with pytest.raises(ValueError):
        store.snapshot("../elsewhere")


def test_sandbox_and_base_store_are_isolated(spark, store):
    store.save("a", spark.range(1))
    version = store.sandbox("trial").current()
    version.append("a", spark.range(7, 8))
    version.publish()
    assert ids(store.read("a")) == [0]
    store.save("a", spark.range(3))
    assert ids(store.sandbox("trial").read("a")) == [0, 7]


def test_deep_copy_does_not_read_source_files(spark, store, tmp_path):
    store.save("a", spark.range(3))
    copied_store = store.copy_to(str(tmp_path / "copy"), own_files=True)
    assert ids(copied_store.read("a")) == [0, 1, 2]
    assert all("/copy/" in file for file in copied_store.read("a").inputFiles())


def test_unused_folders_excludes_snapshot_and_sandbox_data(spark, store):
    store.save("a", spark.range(1))
    store.snapshot("kept")
    store.save("a", spark.range(2))
    store.sandbox("trial").save("a", spark.range(9))
    store.save("a", spark.range(3))
    store.save("a", spark.range(4))
    assert ids(spark.read.parquet(*store.unused_folders(keep_versions=1))) == [0, 1, 2]
    assert (
        store.unused_folders(keep_versions=2)
        == store.sandbox("trial").unused_folders(keep_versions=1)
        == []
    )


def test_append_rejects_column_type_change(spark, store):
    version = store.current()
    version.append("a", spark.range(1))
    with pytest.raises(TypeError):
        version.append("a", make_df(spark, "id string", [("x",)]))


def make_budget_df(spark, budget_numbers, day):
    rows = [
        {
            "raw_sk": day * 1000 + n,
            "budget_id": f"B{n}",
            "load_ts": datetime(2024, 1, day),
        }
        for n in budget_numbers
    ]
    return make_raw_df(spark, BUDGET_ITEMS, rows)


def count_rows_written(store, files_before: set) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in list_stored_files(store) - files_before
    )


def list_stored_files(store) -> set:
    return set(Path(store.root.removeprefix("file:")).rglob("*.parquet"))


@pytest.mark.parametrize(
    ("domain", "feed", "written"),
    [(Finance, BUDGET_ITEMS, 200), (Workforce, EMPLOYEES, 400)],
)
def test_small_merge_into_large_table_writes_only_affected_keys(
    spark, store, domain, feed, written
):
    version = store.current()
    reduction = domain.feeds[feed]

    def make_batch_df(step: int, day: int):
        select_exprs = (
            f"id + {day}00000 as raw_sk",
            f"id as {reduction.key}",
            f"'2024-01-0{day}' as load_ts",
        )
        return conform_to_schema(
            spark.range(0, 70_000, step).selectExpr(*select_exprs), SCHEMAS[feed]
        )

    initial_df = make_batch_df(step=1, day=1)
    updates_df = make_batch_df(step=350, day=2)
    merge_into(version, "table", reduction, initial_df)
    files_before = list_stored_files(store)
    merge_into(version, "table", reduction, updates_df)
    assert count_rows_written(store, files_before) == written
    merged_df = version.read("table")
    rebuilt_df = reduction.build(initial_df.union(updates_df))
    assert (
        merged_df.toArrow().sort_by("raw_sk").to_pydict()
        == rebuilt_df.toArrow().sort_by("raw_sk").to_pydict()
    )


def test_merge_is_idempotent_and_compaction_preserves_rows(spark, store):
    version = store.current()
    reduction = Finance.feeds[BUDGET_ITEMS]
    merge_into(version, "lines", reduction, make_budget_df(spark, range(50), day=2))
    for day in (3, 3, 1):
        merge_into(version, "lines", reduction, make_budget_df(spark, [7], day))
    expected = to_multiset([3007 if n == 7 else 2000 + n] for n in range(50))
    assert to_multiset(version.read("lines").select("raw_sk")) == expected
    version.compact("lines")
    assert to_multiset(
        version.read("lines").select("raw_sk")
    ) == expected and "Exchange" not in get_formatted_plan(version.read("lines"))


def test_repeated_appends_and_upserts_are_auto_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("martloom.sources.store._FOLDERS_PER_FOLD", 3)
    version = store.current()
    for row_id in range(11):
        version.append("all", spark.range(row_id, row_id + 1, numPartitions=1))
        version.overlay(
            "last",
            make_df(spark, "key int, id long", [(row_id % 4 or None, row_id)]),
            ["key"],
        )
    assert (ids(version.read("all")), ids(version.read("last"))) == (
        list(range(11)),
        [7, 8, 9, 10],
    )
    assert len(version.folders("all")) == len(version.folders("last")) == 3


def test_generated_surrogate_keys_do_not_collide_with_later_source_keys(spark, store):
    version = store.current()
    for source_keys in ([10, None, None], [11, 12, 13, None]):
        append_raw(version, QUOTES, make_df(spark, "raw_sk long", zip(source_keys)))
    assert len({row.raw_sk for row in version.read(QUOTES).collect()}) == 7


def test_generated_surrogate_key_can_reach_max_long(spark, store):
    lines = [
        {"target_table": EMPLOYEES, "line_text": f"{raw_sk}{',' * 13}"}
        for raw_sk in (2**63 - 2, 5, "")
    ]
    version = store.current()
    load_lines(version, make_raw_df(spark, LANDING_LINES_TABLE, lines), [EMPLOYEES])
    assert sorted(row.raw_sk for row in version.read(EMPLOYEES).collect()) == [
        5,
        2**63 - 2,
        2**63 - 1,
    ]


def test_append_preserves_source_keys_and_generates_missing_keys_above_max(
    spark, store
):
    version = store.current()
    ddl = "raw_sk long, rate_date string, exchange_rate string"
    first_batch = [(None, "2024-01-05", "1.123456785"), (40, None, None)]
    append_raw(version, QUOTES, make_df(spark, ddl, first_batch), datetime(2024, 1, 9))
    append_raw(
        version,
        QUOTES,
        make_df(spark, ddl, [(7, None, None), (None, None, None)]),
        datetime(2024, 1, 10),
    )
    rows = sorted(version.read(QUOTES).collect())
    assert [row.raw_sk for row in rows[:2]] == [7, 40] and len(
        {row.raw_sk for row in rows}
    ) == 4
    assert (rows[2].rate_date, rows[2].exchange_rate) == (
        date(2024, 1, 5),
        Decimal("1.12345679"),
    )
    assert [row.load_ts.day for row in rows] == [10, 9, 9, 10]


@pytest.mark.parametrize(
    ("column", "value"), [("base_currency", "ZEQQ"), ("rate_date", "soon")]
)
def test_conform_to_schema_rejects_invalid_values(spark, column, value):
    with pytest.raises(PySparkException, match=column):
        conform_to_schema(
            make_df(spark, f"{column} string", [(value,)]), SCHEMAS[QUOTES]
        ).collect()


def test_interrupted_or_repeated_load_does_not_duplicate_lines(spark, store):
    # Line 2 is intentionally malformed.
    text_by_id = {
        1: "r1,2024-01-05,ZEQ,KOJ,2,feed,",
        2: "r2,2024-01-32,ZEQ,KOJ,2,feed,",
        3: "r1,2024-01-05,ZEQ,KOJ,2,feed,",
    }

    def load(*line_ids):
        version = store.current()
        lines = [
            {"line_id": n, "target_table": QUOTES, "line_text": text_by_id[n]}
            for n in line_ids
        ]
        load_lines(version, make_raw_df(spark, LANDING_LINES_TABLE, lines), [QUOTES])
        return version

    load(1, 2)
    load(1, 1, 2).publish()
    load(1, 2, 3).publish()
    assert [row.line_id for row in sorted(store.read(QUOTES).collect())] == [1, 3]
    quarantined_df = store.read(QUARANTINE_TABLE).select(
        "line_text", "reason", "bad_column"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [(text_by_id[2], "BAD_VALUE", "rate_date")]
    )
    assert store.read(PROCESSED_LINES_TABLE).count() == 3


def test_schema_validation_reports_missing_and_mistyped_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    quotes = pq.read_table(tmp_path / f"{QUOTES}.parquet").drop_columns(
        ["source_system", "exchange_rate"]
    )
    pq.write_table(
        quotes.append_column("exchange_rate", pa.array([], pa.float64())),
        tmp_path / f"{QUOTES}.parquet",
    )
    with pytest.raises(
        SchemaMismatch, match=r"exchange_rate is double, .* source_system is missing"
    ):
        read_raw(spark, data_dir, QUOTES, verify=True)


@pytest.mark.parametrize("files_per_task", [2, 100])
def test_schema_validation_reports_single_invalid_file(
    spark, tmp_path, monkeypatch, files_per_task
):
    monkeypatch.setattr("martloom.sources.footers._FILES_PER_TASK", files_per_task)
    data_dir = tmp_path / "a folder with spaces"
    for _ in range(7):
        write_feed_file(data_dir, QUOTES, [{}])
    assert read_raw(spark, str(data_dir), QUOTES, verify=True).count() == 7
    write_feed_file(data_dir, QUOTES, [{}], without="rate_date")
    with pytest.raises(
        SchemaMismatch, match=r"rate_date is missing, expected date \(in file:"
    ):
        read_raw(spark, str(data_dir), QUOTES, verify=True)


def test_schema_validation_accepts_partition_columns(spark, tmp_path):
    quotes_df = make_raw_df(spark, QUOTES, [{"rate_date": date(2024, 1, 5)}])
    quotes_df.write.parquet(f"{tmp_path}/{QUOTES}.parquet", partitionBy="rate_date")
    assert to_multiset(
        read_raw(spark, str(tmp_path), QUOTES, verify=True)
    ) == to_multiset(quotes_df)


def test_scratch_files_are_deleted_on_context_exit_unless_retained(spark):
    files_before = list_scratch_files(spark)
    with releasing_scratch(spark):
        with releasing_scratch(spark):
            retained_df = materialize_to_parquet(
                reliable_checkpoint(materialize_to_parquet(spark.range(3))), keep=True
            )
        assert ids(retained_df) == [0, 1, 2]
    assert list_scratch_files(spark) <= files_before


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
