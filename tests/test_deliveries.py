"""Tests that typed-row deliveries load atomically and idempotently, and that sandbox loads report an exact diff."""

import pytest

from martloom.plans.finance.models import ACCOUNTS
from martloom.plans.general.models import COUNTRIES
from martloom.plans.operations.queries import hr_delivery_load
from martloom.plans.operations.trials import diff_mart_rows, run_sandbox_load
from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.staging import DEPARTMENTS, EMPLOYEES
from martloom.sources.deliveries import load_rows, rejected_table_name
from martloom.sources.footers import SchemaMismatch
from martloom.sources.scratch import materialize_to_parquet
from tests.support import (
    to_multiset,
    make_df,
    get_formatted_plan,
    make_raw_df,
    measure_shuffle_bytes,
    run_reference_sql,
)


def test_schema_mismatch_in_any_table_aborts_entire_load(spark, store):
    version = store.current()
    accounts_df = make_raw_df(spark, ACCOUNTS, [{}])
    countries_df = make_raw_df(spark, COUNTRIES, [{}])
    for invalid_df in (
        countries_df.drop("region"),
        countries_df.withColumn("region", countries_df.raw_sk),
    ):
        with pytest.raises(SchemaMismatch, match="region is"):
            load_rows(version, {ACCOUNTS: accounts_df, COUNTRIES: invalid_df})
    assert version.tables == {}


def test_labelled_rows_are_loaded_or_rejected_once_across_deliveries(spark, store):
    version = store.current()
    codes_by_label = {9: "AA", 5: "TOO LONG", 3: None, 1: "😀😀"}
    for labels in ([9, 5, 3], [9, 5, 3], [5, 3, 1]):
        delivery_df = make_raw_df(
            spark,
            COUNTRIES,
            [
                {"raw_sk": label, "country_code_iso2": codes_by_label[label]}
                for label in labels
            ],
        )
        load_rows(
            version,
            {COUNTRIES: delivery_df.withColumnRenamed("raw_sk", "label")},
            "label",
        )
    assert to_multiset(
        version.read(COUNTRIES).select("raw_sk", "label")
    ) == to_multiset([(1, 3), (2, 9), (3, 1)])
    rejected_df = version.read(rejected_table_name(COUNTRIES)).select("label", "reason")
    assert to_multiset(rejected_df) == to_multiset(
        [(5, "country_code_iso2 is longer than 2")]
    )


def expected_mart_diff(mart: str, before_dir: str, after_dir: str):
    key_column = {
        "d_department_current": "department_id",
        "d_job_current": "job_id",
    }.get(mart, "employee_id")
    before, after = (
        {
            (row[key_column], row.get("valid_from")): row
            for row in run_reference_sql(input_dir, mart).to_pylist()
        }
        for input_dir in (before_dir, after_dir)
    )
    for key in before.keys() | after.keys():
        if key not in before or key not in after:
            yield mart, *key, "added" if key in after else "removed", None
        elif changed_columns := [
            col
            for col in sorted(after[key])
            if after[key][col] != before[key][col] and not col.endswith("_key")
        ]:
            yield mart, *key, "changed", ",".join(changed_columns)


def test_diff_shuffles_only_changed_rows(spark, as_if_huge):
    common_rows = [(f"P{i}", "a" * 200, "b") for i in range(2000)]
    old_rows = [
        (None, "x", None),
        ("case", "x", "y"),
        ("border", "xy", ""),
        ("blank", None, None),
        ("gone", None, None),
    ]
    new_rows = [
        (None, None, "x"),
        ("case", "X", "y"),
        ("border", "x", "y"),
        ("blank", None, ""),
        ("new", None, None),
    ]
    before_df, after_df = (
        materialize_to_parquet(
            make_df(
                spark,
                "row_key int, id string, a string, b string",
                [(n, *row) for n, row in enumerate(rows)],
            )
        )
        for rows in (old_rows + common_rows, common_rows + new_rows)
    )
    diff_df = diff_mart_rows(before_df, after_df, ["id"])
    changed_columns_by_id = {None: "a,b", "case": "a", "border": "a,b", "blank": "b"}
    expected = [
        (key, "changed", columns) for key, columns in changed_columns_by_id.items()
    ]
    assert to_multiset(diff_df) == to_multiset(
        [*expected, ("gone", "removed", None), ("new", "added", None)]
    )
    assert measure_shuffle_bytes(diff_df) < 5000
    assert diff_mart_rows(before_df, before_df, ["id"]).collect() == []


def test_numbered_spells_shuffle_events_only_once(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(
        "martloom.operators.numbering.with_position", lambda sorted_df, name: sorted_df
    )
    hr = Workforce.from_folder(spark, messy_dir)
    for spells_df in (hr.numbered_job_spells, hr.numbered_pay_spells):
        assert get_formatted_plan(spells_df).count(") Exchange") == 1


def test_sandbox_load_rebuilds_only_histories_affected_by_delivery(
    spark, store, messy_dir, monkeypatch
):
    refreshed = []
    base_hr = Workforce.from_store(store.current(), messy_dir)
    base_hr.share_inputs()
    monkeypatch.setattr(
        "martloom.plans.operations.trials.store_marts",
        lambda hr, version: refreshed.append(hr),
    )
    delivery = {
        DEPARTMENTS: make_raw_df(
            spark, DEPARTMENTS, [{"raw_sk": 10**6, "department_id": "new"}]
        )
    }
    run_sandbox_load(
        Workforce, store, "trial", delivery, messy_dir, base_hr.as_of, base_hr
    )
    (sandbox_hr,) = refreshed
    assert (
        sandbox_hr.staged(EMPLOYEES) is base_hr.staged(EMPLOYEES)
        and sandbox_hr.numbered_employees is base_hr.numbered_employees
    )
    assert [
        hr.departments_current.where("department_id = 'new'").count()
        for hr in (base_hr, sandbox_hr)
    ] == [0, 1]
