"""End-to-end CLI tests, from raw tables to published marts."""

from datetime import date
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException

from martloom.cli import main
from martloom.plans.finance.models import ACCOUNTS, BUDGET_ITEMS, COST_CENTERS, Finance
from martloom.plans.general.models import General
from martloom.sources.landing import LANDING_LINES_TABLE
from martloom.sources.store import Store
from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    write_feed_file,
    run_reference_sql,
)


@pytest.fixture
def finance(tmp_path):
    """Return a CLI runner for a finance domain with one budget item in a feed file and another in a landing line."""
    write_feed_file(tmp_path / "in", COST_CENTERS, [{"cost_center_id": "K1"}])
    write_feed_file(tmp_path / "in", ACCOUNTS, [])
    write_feed_file(
        tmp_path / "in", BUDGET_ITEMS, [{"budget_id": "first", "cost_center_id": "K1"}]
    )
    write_feed_file(
        tmp_path / "in",
        LANDING_LINES_TABLE,
        [{"target_table": BUDGET_ITEMS, "line_text": "r,loaded,,,K1,,,,,,,,"}],
    )
    path_args = ["--input", str(tmp_path / "in"), "--warehouse", str(tmp_path)]
    return lambda command, *args: main([command, "finance", *args, *path_args])


def test_sandbox_load_is_isolated_and_can_be_rolled_back(
    spark, messy_dir, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path)]
    path_args = [*warehouse_args, "--input", messy_dir]
    store = Store(spark, str(tmp_path / "finance"))
    reference_rows = run_reference_sql(messy_dir, "finance_sandbox_trial").to_pylist()

    def assert_report_matches(environment: str, source_store: Store) -> None:
        expected = [
            list(row.values())[1:]
            for row in reference_rows
            if row["environment"] == environment
        ]
        assert to_multiset(
            Finance.published(
                source_store.current(), messy_dir
            ).budget_variance_by_division
        ) == to_multiset(expected)

    main(["refresh-all", "--domains", "finance", *path_args])
    main(["snapshot", "finance", "clean", "--sandbox", "mine", *warehouse_args])
    main(["load", "finance", "--sandbox", "mine", *path_args])
    main(["refresh", "finance", "--sandbox", "mine", *path_args])
    assert_report_matches("sandbox", store.sandbox("mine"))
    assert_report_matches("base", store)
    main(["restore", "finance", "clean", "--sandbox", "mine", *warehouse_args])
    assert_report_matches("base", store.sandbox("mine"))

    capsys.readouterr()
    main(
        [
            "sql",
            "finance",
            "SELECT concat('centers=', count(*)) FROM d_cost_center",
            *path_args,
        ]
    )
    assert (
        f"centers={run_reference_sql(messy_dir, 'd_cost_center').num_rows} "
        in capsys.readouterr().out
    )


def test_calendar_days_populate_date_dimension_and_survive_compaction(
    spark, empty_dir, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path)]
    main(
        ["calendar", "2024-02-27", "2024-02-29", "--input", empty_dir, *warehouse_args]
    )
    main(
        ["calendar", "2024-02-29", "2024-03-01", "--input", empty_dir, *warehouse_args]
    )
    main(["compact", "general", "date_dimension_raw", *warehouse_args])
    main(["refresh", "general", "--input", empty_dir, *warehouse_args])
    days = Store(spark, str(tmp_path / "general")).read("d_date").collect()
    assert len(days) == 4 and [day.full_date for day in days if day.is_month_end] == [
        date(2024, 2, 29)
    ]

    capsys.readouterr()
    main(["unused", "general", "--keep-versions", "1", *warehouse_args])
    assert spark.read.parquet(*capsys.readouterr().out.split()).count() == 5


def test_follow_with_drain_processes_all_available_files(spark, messy_dir, tmp_path):
    for feed in General.feeds:
        write_feed_file(tmp_path / "in", feed, generate_messy_tables(seed=1)[feed])
    main(
        [
            "follow",
            "general",
            "--drain",
            "--input",
            str(tmp_path / "in"),
            "--warehouse",
            str(tmp_path),
        ]
    )
    for mart in General.marts():
        assert_matches_sql(
            Store(spark, str(tmp_path / "general")).read(mart), messy_dir, mart
        )


@pytest.mark.parametrize(
    "steps", [steps for steps in permutations("LFRS") if steps[-1] in "RS"], ids="".join
)
def test_load_new_file_refresh_and_stream_are_order_independent(
    spark, tmp_path, finance, steps
):
    late_rows = [
        {"raw_sk": 2, "budget_id": "late", "cost_center_id": "K1"},
        {"raw_sk": 3, "budget_id": "loaded"},
    ]
    actions = {
        "L": lambda: finance("load"),
        "F": lambda: write_feed_file(tmp_path / "in", BUDGET_ITEMS, late_rows),
        "R": lambda: finance("refresh"),
        "S": lambda: finance("follow", "--drain"),
    }
    for step in steps:
        actions[step]()
    facts_df = (
        Store(spark, str(tmp_path / "finance"))
        .read("f_budget_variance")
        .select("budget_id", "cost_center_key")
    )
    assert to_multiset(facts_df) == to_multiset(
        [("first", 1), ("late", 1), ("loaded", 1)]
    )


def test_schema_mismatch_fails_refresh_and_stream_before_publishing(
    spark, tmp_path, finance
):
    write_feed_file(tmp_path / "in", BUDGET_ITEMS, [{"raw_sk": 2}], without="budget_id")
    with pytest.raises(SystemExit, match="budget_id is missing"):
        finance("refresh")
    with pytest.raises(StreamingQueryException, match="budget_id is missing"):
        finance("follow", "--drain")
    assert Store(spark, str(tmp_path / "finance")).current().number == 0


def test_load_report_lists_every_file(tmp_path, finance, capsys):
    lines = [
        {"line_id": 10 + n, "target_table": BUDGET_ITEMS, "file_name": f"part{n}.csv"}
        for n in range(30)
    ]
    write_feed_file(tmp_path / "in", LANDING_LINES_TABLE, lines)
    finance("load")
    assert capsys.readouterr().out.count(".csv\t0\t1") == 30


def test_load_rows_is_idempotent_and_propagates_to_marts(spark, tmp_path, finance):
    write_feed_file(
        tmp_path / "new",
        COST_CENTERS,
        [{"cost_center_id": "K1", "division": "North"}],
        without="raw_sk",
    )
    for _ in range(2):
        finance("load-rows", COST_CENTERS, "--delivery", str(tmp_path / "new"))
    finance("refresh")
    store = Store(spark, str(tmp_path / "finance"))
    assert (
        store.read(COST_CENTERS).count(),
        store.read("f_budget_variance").first().division,
    ) == (1, "North")
