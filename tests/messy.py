"""Generate small random tables with ties, nulls, duplicates, hierarchy cycles and extreme values.

All names, addresses and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

from martloom.sources.landing import TARGET_ID_COLUMNS, delivered_columns
from martloom.sources.schemas import BUSINESS_KEYS, SCHEMAS


def _make_skewed_ids(prefix: str, count: int) -> list[str]:
    """Return a skewed pool of ids in which the first id makes up about a third of the entries."""
    return (
        [f"{prefix}0"] * (count // 2 + 2)
        + [f"{prefix}{n}" for n in range(1, count)]
        + [f"{prefix}1 ", "é", ""]
    )


def _parse_decimals(text: str) -> list[Decimal]:
    return [Decimal(value) for value in text.split()]


_DAYS = [
    date(2015, 5, 5),
    date(2020, 2, 29),
    date(2021, 3, 14),
    date(2021, 6, 30),
    date(2021, 7, 1),
]
_DAYS += [
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 3, 31),
    date(2023, 4, 1),
    date(2024, 1, 1),
    date(2024, 3, 2),
]
# 02:30 on 2021-03-14 falls in the DST gap of the test session's time zone.
_TIMES = [
    datetime(day.year, day.month, day.day) + timedelta(seconds=seconds)
    for day in _DAYS[1:-1]
    for seconds in (0, 0, -0.5, 0.25, 1, 9000)
]
_VALUES_BY_TYPE = {
    StringType: [
        "ana-maría",
        "ANA-MARÍA",
        "o'neil j.r.",
        " Юлия  Ли ",
        "\tx|y",
        "",
        'say "a, b"',
    ],
    DateType: _DAYS,
    TimestampNTZType: _TIMES,
    BooleanType: [True, True, False],
    LongType: [0, 1, 2, 3, 4, 29, 30, 31],
}
_CURRENCIES = ["ZEQ", "ZEQ", "KOJ", "MUX", "koj"]
_AMOUNTS = _parse_decimals(
    "0 0.01 200 200.01 199.99 -200 1250.5 9999999999999999.99 -9999999999999999.99"
)
_VALUES_BY_COLUMN = {
    "raw_row_id": ["9", "10", "10.1"],
    "employee_id": _make_skewed_ids("P", 60),
    "manager_employee_id": _make_skewed_ids("P", 64),
    "department_id": _make_skewed_ids("D", 8),
    "job_id": _make_skewed_ids("J", 8),
    "budget_id": _make_skewed_ids("B", 150),
    "cost_center_id": _make_skewed_ids("K", 8),
    "cost_center": _make_skewed_ids("k", 8),
    "account_id": _make_skewed_ids("A", 25),
    "parent_account_id": [f"A{n}" for n in range(28)],
    "account_category": ["Staff costs", "Staff costs", "Freight"],
    "employment_status": ["Active"] * 6 + ["ACTIVE", "Active ", "Left"],
    "termination_date": [None] * 30 + _DAYS,
    "fiscal_year": [2022, 2023, 2024, 2024, 1899, 1900, 9999, 2**40],
    "fiscal_quarter": [1, 2, 3, 4, 4, 0, 2**40],
    "currency_code": _CURRENCIES,
    "base_currency": _CURRENCIES,
    "target_currency": _CURRENCIES,
    "exchange_rate": _parse_decimals(
        "0 -2 0.00000001 0.781 3 8 148.35 200000000 9999999999.99999999"
    ),
    "budget_amount": _AMOUNTS,
    "actual_amount": _AMOUNTS,
    "salary_amount": _parse_decimals("0 -5 0.01 200 200.01 51000 9999999999.99"),
    "bonus_target_pct": _parse_decimals("0 12.5"),
    "fte_standard_hours": _parse_decimals("0.5 38"),
}
_INVALID_FIELDS = [
    "1e3",
    " 1",
    "+1",
    "1.",
    ".5",
    "٣",
    "9223372036854775808",
    "9999999999999999.995",
    "ZEQQ",
]
_INVALID_FIELDS += [
    "2023-02-29",
    "0000-01-01",
    "2024-1-5",
    "2024-01-05 24:00:00",
    "2024-01-05T10:00:00",
]
_INVALID_FIELDS += ['a"b', '"a', "a,b", "a\nb"]
_EDGE_CASE_FIELDS = [
    '""',
    "007",
    "-0",
    "0.005",
    "-0.000000005",
    "0001-01-01",
    "2024-01-05 10:00:00.123456789",
    '"a\nb"',
]
_ROW_COUNTS = {
    "employees_raw": 300,
    "employee_job_events_raw": 400,
    "compensation_events_raw": 400,
}
_ROW_COUNTS |= {"budget_items_raw": 400, "currency_rates_raw": 200}
_REPLAYED_TABLES = (
    "employees_raw",
    "departments_raw",
    "jobs_raw",
    "employee_job_events_raw",
    "compensation_events_raw",
)


def _random_value(rng: random.Random, column: StructField):
    pool = _VALUES_BY_COLUMN.get(column.name) or _VALUES_BY_TYPE[type(column.dataType)]
    return None if rng.random() < 0.07 else rng.choice(pool)


def _random_raw_rows(rng: random.Random, table: str) -> list[dict]:
    count = _ROW_COUNTS.get(table, 60)
    rows: list[dict] = []
    for raw_sk in rng.sample(range(1, 10 * count), count):
        row = {column.name: _random_value(rng, column) for column in SCHEMAS[table]}
        if rows and rng.random() < 0.3:
            updated_columns = rng.choice([["load_ts"], ["load_ts", "src_updated_at"]])
            row = rng.choice(rows) | {
                name: row[name] for name in updated_columns if name in row
            }
        rows.append(row | {"raw_sk": raw_sk})
    return (
        rows + rng.choices(rows, k=count // 10) if table in _REPLAYED_TABLES else rows
    )


def _random_landing_line(rng: random.Random, line_id: int) -> dict:
    def random_csv_field(column: StructField) -> str:
        if rng.random() < 0.08:
            return rng.choice(_INVALID_FIELDS + _EDGE_CASE_FIELDS)
        value = _random_value(rng, column)
        text = (
            ""
            if value is None
            else f"{value:f}" if isinstance(value, Decimal) else str(value)
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or rng.random() < 0.1
            else text
        )

    table = rng.choice(list(TARGET_ID_COLUMNS))
    text = ",".join(map(random_csv_field, delivered_columns(table)))
    return {
        "line_id": line_id,
        "target_table": rng.choice([table] * 20 + ["other", None]),
        "file_name": rng.choice(["a.csv", "b.csv", None]),
        "line_text": rng.choice([text] * 20 + [text[:-20], "", None]),
        "received_at": rng.choice(_TIMES[-3:] + [None]),
    }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = [
        _random_landing_line(rng, line_id)
        for line_id in rng.sample(range(-(2**61), 2**61), 400)
    ]
    return {table: _random_raw_rows(rng, table) for table in BUSINESS_KEYS} | {
        "landing_lines": lines + lines[:41]
    }
