"""Synthetic company dataset, small enough to calculate every expected result by hand.

P1 changes their name. P2's termination is loaded months late. P3's latest record is resent with no
changes, and P3 is their own manager. P15 is hired on the last day, with a null last name and an
unknown job. Three landing lines are deliberately malformed.
"""

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_type

from martloom.sources.schemas import SCHEMAS


def parse_cells(table: str) -> list[list[str]]:
    """Split a pipe-delimited table into rows of trimmed cells. A hyphen represents null."""
    return [
        [cell.strip() for cell in line.split("|")]
        for line in table.strip().splitlines()
    ]


def _parse_typed_rows(table_name: str, table: str) -> list[dict]:
    def cast_cell(column: str, cell: str):
        text = None if cell == "-" else cell.replace("·", " ")
        return (
            pa.scalar(text, pa.string())
            .cast(to_arrow_type(SCHEMAS[table_name][column].dataType))
            .as_py()
        )

    header, *rows = parse_cells(table)
    return [
        {
            column: cast_cell(column, cell)
            for column, cell in zip(header, row, strict=True)
        }
        for row in rows
    ]


def _merge_table_parts(table_name: str, *tables: str) -> list[dict]:
    parts = zip(
        *(_parse_typed_rows(table_name, table) for table in tables), strict=True
    )
    return [
        {column: value for part in row for column, value in part.items()}
        for row in parts
    ]


# Wide tables are split by column into several parts. A middle dot marks a space that parsing must preserve.
_TABLES = {
    "employees_raw": (
        """
        employee_id | first_name | last_name  | date_of_birth | email            | src_updated_at | load_ts
        P1          | Ada        | Stone      | 1980-05-01    | ADA@Example.test | 2020-01-01     | 2020-01-01
        P1          | ADA        | o'neil-ray | 1980-05-01    | ADA@Example.test | 2021-09-01     | 2021-09-01
        P2          | bo         | dale       | -             | -                | 2021-04-01     | 2021-04-01
        P2          | bo         | dale       | -             | -                | 2022-11-30     | 2023-02-01
        P3          | Cy         | Fenn       | -             | -                | 2021-01-01     | 2021-01-01
        P3          | CY         | FENN       | -             | -                | 2023-03-01     | 2023-03-01
        P15         | Di         | -          | -             | -                | -              | 2023-12-31""",
        """
        hire_date  | termination_date | employment_status | employment_type
        2020-01-01 | -                | Active            | Permanent
        2020-01-01 | -                | Active            | Permanent
        2021-04-01 | -                | Active            | Casual
        2021-04-01 | 2022-11-30       | Left              | Casual
        2021-01-01 | -                | Active            | Permanent
        2021-01-01 | -                | Active            | Permanent
        2023-12-31 | -                | Active            | Permanent""",
    ),
    "departments_raw": (
        """
        department_id | department_name | cost_center | business_unit | manager_employee_id | load_ts
        D1            | ·Sales·         | k1          | North         | P1                  | 2020-06-01
        D1            | Trade           | k1          | North         | P1                  | 2023-05-01
        D2            | Labs            | K2          | South         | P9                  | 2020-01-01""",
    ),
    "jobs_raw": (
        """
        job_id | job_title | job_family | job_level | exempt_flag | fte_standard_hours | load_ts
        J1     | ·Clerk    | Office     | l1        | -           | 38                 | 2020-01-01
        J2     | Chief     | Office     | l2        | true        | 40                 | 2020-01-01""",
    ),
    "employee_job_events_raw": (
        """
        employee_id | effective_date | job_id | department_id | manager_employee_id | src_updated_at | load_ts
        P1          | 2020-01-01     | J2     | D1            | -                   | 2020-01-01     | 2020-01-01
        P2          | 2021-04-01     | J1     | D1            | P1                  | 2021-04-01     | 2021-04-03
        P2          | 2021-04-01     | J1     | D2            | P1                  | 2021-04-02     | 2021-04-02
        P2          | 2021-10-01     | J1     | D1            | P1                  | 2021-10-01     | 2021-10-01
        P3          | 2021-01-01     | J1     | D2            | P3                  | -              | 2021-04-03
        P15         | 2023-12-31     | J9     | D1            | P2                  | 2023-12-31     | 2023-12-31""",
    ),
    "compensation_events_raw": (
        """
        raw_sk | employee_id | effective_date | salary_amount | bonus_target_pct | currency_code | load_ts
        1      | P1          | 2020-01-01     | 3000          | 10               | zeq           | 2020-01-01
        2      | P1          | 2022-04-01     | 3100          | 10               | zeq           | 2022-04-01
        2      | P1          | 2022-04-01     | 3100          | 10               | zeq           | 2022-04-01
        3      | P2          | 2021-04-01     | 2200          | -                | koj           | 2021-04-01
        4      | P15         | 2023-12-31     | 1000          | -                | koj           | 2023-12-31""",
    ),
    "budget_items_raw": (
        """
        budget_id | fiscal_year | fiscal_quarter | cost_center_id | account_id | load_ts
        B1        | 2024        | 1              | K1             | A2         | 2022-06-01
        B1        | 2024        | 1              | K1             | A2         | 2023-06-01
        B2        | 2024        | 2              | K1             | A1         | 2023-06-01
        B3        | 2022        | 1              | K2             | A2         | 2021-06-01
        B4        | 2024        | 5              | K9             | A9         | 2023-06-01""",
        """
        budget_amount | actual_amount | currency_code
        4000          | -             | ZEQ
        5000          | 5500          | ZEQ
        1000          | -             | ZEQ
        800           | 799           | KOJ
        0             | 10            | KOJ""",
    ),
    "cost_centers_raw": (
        """
        cost_center_id | cost_center_name | division | active_flag | load_ts
        K1             | Shop             | West     | true        | 2020-01-01
        K1             | Store            | West     | true        | 2023-06-01
        K2             | Lab              | East     | false       | 2020-01-01
        K3             | Idle             | East     | true        | 2020-01-01""",
    ),
    "gl_accounts_raw": (
        """
        account_id | account_name | account_category | parent_account_id | load_ts
        A1         | Costs        | Other            | -                 | 2020-01-01
        A2         | Wages        | Staff costs      | A1                | 2020-01-01""",
    ),
    "date_dimension_raw": (
        """
        date_key | full_date  | day_of_month | fiscal_year | fiscal_quarter | is_weekend | is_holiday | load_ts
        20210401 | 2021-04-01 | 1            | 2022        | 1              | false      | -          | 2020-01-01
        20211031 | 2021-10-31 | 31           | 2022        | 3              | true       | false      | 2020-01-01
        20211031 | 2021-10-31 | 31           | 2022        | 3              | true       | true       | 2020-01-01""",
    ),
    "country_codes_raw": (
        """
        country_code_iso2 | country_name | currency_code | currency_name | active_flag | load_ts
        AA                | Arland       | KOJ           | Koj           | true        | 2020-01-01
        AA                | Old Arland   | KOJ           | Koj           | false       | 2023-06-01
        BB                | Bryn         | ZEQ           | -             | true        | 2023-06-01
        CCC               | Ciel         | KOJ           | Koj           | false       | 2023-06-01""",
    ),
    "currency_rates_raw": (
        """
        rate_date  | base_currency | target_currency | exchange_rate | load_ts
        2021-04-01 | ZEQ           | KOJ             | 2             | 2021-04-01
        2021-04-01 | ZEQ           | KOJ             | 4             | 2021-04-02
        2021-10-01 | KOJ           | ZEQ             | 0.2           | 2021-10-01""",
    ),
    "landing_lines": (
        """
        line_id | target_table       | file_name | line_text                              | received_at
        1       | budget_items_raw   | b.csv     | r,B2,2024,2,K1,A1,1000.005,900,ZEQ,,,, | 2024-01-03
        1       | budget_items_raw   | b.csv     | r,B2,2024,2,K1,A1,1000.005,900,ZEQ,,,, | 2024-01-03
        2       | budget_items_raw   | b.csv     | r,B9                                   | 2024-01-03
        3       | currency_rates_raw | r.csv     | r,2024-01-02,ZEQ,KOJ,5,bank,           | 2024-01-03
        4       | currency_rates_raw | r.csv     | r,2024-01-02,ZEQ,KOJJ,x,bank,          | 2024-01-03
        5       | employees_raw      | e.csv     | 70,r,P5,"Eve, Jr",,,,,,,,,,2024-01-02  | 2024-01-03
        6       | other              | o.csv     | x                                      | 2024-01-03""",
    ),
}

COMPANY_TABLES = {
    name: _merge_table_parts(name, *parts) for name, parts in _TABLES.items()
}
