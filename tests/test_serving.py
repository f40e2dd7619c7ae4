"""Test role-based masking of SQL queries on raw tables and across domains."""

import pytest
from pyspark.errors import AnalysisException

from martloom.cli import main
from martloom.plans.serving.statements import run_sql
from martloom.plans.workforce.models import Workforce
from tests.company import COMPANY_TABLES
from tests.support import write_tables


@pytest.fixture(scope="module")
def places(spark, tmp_path_factory) -> list[str]:
    warehouse_dir = tmp_path_factory.mktemp("served")
    cli_args = [
        "--input",
        write_tables(warehouse_dir / "in", COMPANY_TABLES),
        "--warehouse",
        str(warehouse_dir),
    ]
    main(
        [
            "refresh-all",
            "--domains",
            "general",
            "hr",
            "--as-of",
            "2024-01-01",
            *cli_args,
        ]
    )
    return cli_args


NAME_AND_BIRTH_DATE_SQL = (
    "SELECT first_name, date_of_birth FROM employees_raw WHERE raw_sk = 1"
)
POSITIVE_SALARY_SQL = "SELECT count(*), max(salary_amount) FROM compensation_events_raw WHERE salary_amount > 0"
PAY_WITH_QUARTER_SQL = """
    SELECT employee_name, salary_amount, fiscal_quarter
    FROM f_employee_comp_history JOIN d_date ON full_date = valid_from WHERE employee_id = 'P2'"""


@pytest.mark.parametrize(
    ("role", "statement", "shown"),
    [
        ("DEVELOPER", NAME_AND_BIRTH_DATE_SQL, "Ada|1980-05-01"),
        ("DATASTEWARD", NAME_AND_BIRTH_DATE_SQL, "Ada|1980-05-01"),
        ("MANAGER", NAME_AND_BIRTH_DATE_SQL, "A****|NULL"),
        ("ANALYST", NAME_AND_BIRTH_DATE_SQL, "****|NULL"),
        ("stranger", POSITIVE_SALARY_SQL, "0|NULL"),
        ("owner", PAY_WITH_QUARTER_SQL, "BoDale|2200.00|1"),
        ("manager", PAY_WITH_QUARTER_SQL, "B****|NULL|1"),
    ],
)
def test_query_results_are_masked_by_role(places, capsys, role, statement, shown):
    main(["sql", "hr", statement, "--role", role, *places])
    assert f"|{shown}|" in capsys.readouterr().out.replace(" ", "")


def test_masking_cannot_be_bypassed(spark, places):
    hr_domain = Workforce.from_folder(spark, places[1])
    assert run_sql("SELECT * FROM employees_raw", "owner", hr_domain).count() > 0
    for statement in (
        f"SELECT * FROM parquet.`{places[1]}/employees_raw.parquet`",
        "SELECT * FROM IDENTIFIER('employees' || '_raw')",
        "CREATE TEMPORARY VIEW mine AS SELECT 1",
    ):
        with pytest.raises(AnalysisException):
            run_sql(statement, "analyst", hr_domain)
