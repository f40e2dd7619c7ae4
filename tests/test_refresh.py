"""Test domain refreshes, resuming interrupted runs, and reading the resulting tables and reports."""

from datetime import date
from functools import cmp_to_key

import pytest

from martloom.plans.finance import queries as finance
from martloom.plans.finance.models import BUDGET_ITEMS, COST_CENTERS
from martloom.plans.general import queries as general
from martloom.plans.operations import queries as operations
from martloom.plans.operations.warehouse import refresh_warehouse
from martloom.plans.workforce import queries as workforce
from martloom.plans.workforce.models import Workforce
from martloom.sources.footers import SchemaMismatch
from martloom.sources.schemas import SCHEMAS
from martloom.sources.store import Store
from tests.support import write_feed_file, get_formatted_plan, write_tables

TODAY = date(2024, 1, 1)


def make_cost_center_tables(*center_ids: str) -> dict:
    return {
        COST_CENTERS: [{"cost_center_id": center_id} for center_id in center_ids],
        BUDGET_ITEMS: [{"cost_center_id": "b"}],
    }


def test_interrupted_refresh_is_not_published_and_resumes_without_recomputing(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path / "in", make_cost_center_tables("b"))
    warehouse_dir = str(tmp_path / "out")
    refresh_args = (spark, ["general", "finance"], input_dir, warehouse_dir, TODAY)
    finance_store = Store(spark, f"{warehouse_dir}/finance")
    general_store = Store(spark, f"{warehouse_dir}/general")
    assert refresh_warehouse(*refresh_args)

    write_tables(tmp_path / "in", make_cost_center_tables("a", "b"))
    assert not refresh_warehouse(*refresh_args, stop_after="d_cost_center")
    assert (
        finance_store.read("d_cost_center").count(),
        finance_store.read("f_budget_variance").first().cost_center_key,
    ) == (1, 1)

    assert refresh_warehouse(*refresh_args)
    assert (
        finance_store.read("d_cost_center").count(),
        finance_store.read("f_budget_variance").first().cost_center_key,
    ) == (2, 2)
    assert (
        general_store.current().notes["run"],
        finance_store.current().notes["run"],
    ) == (2, 3)
    assert len(list((tmp_path / "out/finance/tables/d_cost_center").iterdir())) == 2


def test_resumed_refresh_rebuilds_marts_with_new_input(spark, tmp_path):
    refresh_args = (
        spark,
        ["finance"],
        write_tables(tmp_path / "in", make_cost_center_tables("b")),
        str(tmp_path / "out"),
        TODAY,
    )
    refresh_warehouse(*refresh_args, stop_after="d_cost_center")
    write_tables(tmp_path / "in", make_cost_center_tables("a", "b"))
    refresh_warehouse(*refresh_args)
    assert (
        Store(spark, str(tmp_path / "out/finance"))
        .read("f_budget_variance")
        .first()
        .cost_center_key
        == 2
    )


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (workforce.headcount_by_department, {"department_name": 1}),
        (workforce.manager_span_of_control, {"manager_name": 1}),
        (workforce.tenure_by_department, {"department_name": 1}),
        (general.currency_rates_preview, {"rate_date": -1, "currency_pair": 1}),
        (workforce.compensation_current, {"department_name": 1, "job_family": 1}),
        (
            finance.budget_variance_by_division,
            {"fiscal_year": -1, "fiscal_quarter": -1, "division": 1},
        ),
        (finance.cost_center_summary, {"division": 1, "cost_center_name": 1}),
        (general.country_directory, {"continent": 1, "country_name": 1}),
        (general.currency_rates_summary, {"rate_date": -1, "currency_pair": 1}),
    ],
)
def test_reports_are_sorted_with_null_as_the_greatest_value(
    spark, messy_dir, report, order
):
    def compare_rows(left, right):
        for column, direction in order.items():
            left_key, right_key = (
                (row[column] is None, row[column]) for row in (left, right)
            )
            if left_key != right_key:
                return direction if left_key > right_key else -direction
        return 0

    rows = report(spark, messy_dir).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=cmp_to_key(compare_rows))


def test_report_prunes_unused_tables_and_columns(spark, messy_dir):
    report_df = workforce.headcount_by_department(spark, messy_dir)
    scanned_tables = {file.rsplit("/", 1)[1] for file in report_df.inputFiles()}
    assert scanned_tables == {
        "employees_raw.parquet",
        "employee_job_events_raw.parquet",
        "departments_raw.parquet",
    }
    assert "location_code" not in get_formatted_plan(report_df)


def test_employee_filter_is_pushed_down_to_scan(spark, messy_dir):
    history_df = Workforce.from_folder(spark, messy_dir).employees_history.where(
        "employee_id = 'P3'"
    )
    assert "EqualTo(employee_id,P3)" in get_formatted_plan(history_df)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (operations.hr_domain_refresh, "jobs_raw"),
        (operations.finance_domain_refresh, "gl_accounts_raw"),
        (operations.general_domain_refresh, "currency_rates_raw"),
        (operations.warehouse_refresh_resume, "country_codes_raw"),
    ],
)
def test_refresh_fails_on_schema_mismatch_in_a_single_file(
    spark, tmp_path, query, table
):
    for table_name in [*SCHEMAS, table, table]:
        write_feed_file(tmp_path, table_name, [{}])
    write_feed_file(tmp_path, table, [{}], without="load_ts")
    with pytest.raises(SchemaMismatch, match=f"{table}: load_ts is missing"):
        query(spark, str(tmp_path))
