"""Check every query with an exact result against hand-calculated expected rows for a small sample company."""

from decimal import Decimal
from pathlib import Path

import pytest

from martloom import crosscheck
from tests.company import COMPANY_TABLES, parse_cells
from tests.queries import QUERIES, submit_selected_queries
from tests.support import write_tables


def load_expected_results() -> dict[str, tuple[str, list[list[str]]]]:
    """Map each query name to its row filter condition and expected table (header row first)."""
    _, *blocks = (
        Path(__file__).with_name("worked_results.txt").read_text("utf-8").split("\n\n")
    )
    results = {}
    for title, table in (block.split("\n", 1) for block in blocks):
        query_names, _, condition = title.partition(" where ")
        results |= dict.fromkeys(
            query_names.split(), (condition or "true", parse_cells(table))
        )
    return results


EXPECTED_RESULTS = load_expected_results()


def shown(value) -> str:
    if isinstance(value, Decimal | float):
        return f"{Decimal(value).normalize():f}"
    if isinstance(value, bool):
        return str(value).lower()
    return (
        "-"
        if value is None
        else str(value).removesuffix(".000000").removesuffix(" 00:00:00")
    )


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("company"), COMPANY_TABLES)

    def collect_actual_rows(name: str) -> list:
        condition, (columns, *_) = EXPECTED_RESULTS[name]
        return QUERIES[name](spark, data_dir).where(condition).select(columns).collect()

    return submit_selected_queries(request, test_result, collect_actual_rows)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_result(results, name):
    _, (_, *expected) = EXPECTED_RESULTS[name]
    assert sorted([*map(shown, row)] for row in results[name].result()) == sorted(
        expected
    )


def test_every_query_with_reference_sql_has_expected_results():
    assert QUERIES.keys() & crosscheck.definitions().keys() <= EXPECTED_RESULTS.keys()
