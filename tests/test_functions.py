"""Edge-case tests for text, date, money and delimited-text expressions. All names are fictional."""

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col

from martloom.functions import dates, money, text
from martloom.functions.delimited import parse_field, is_valid_field, split_record
from martloom.sources.raw import date_spine
from martloom.sources.schemas import SCHEMAS
from tests.support import make_df


def evaluate(spark, schema, rows, column):
    return [value for (value,) in make_df(spark, schema, rows).select(column).collect()]


def test_capitalizes_words_after_space_hyphen_and_period(spark):
    cases = {
        "ANNE-MARIE": "Anne-Marie",
        "D'ARCY": "D'arcy",
        "j.r.  van DYK ": "J.R.  Van Dyk ",
        "-юЛИЯ\tли": "-Юлия\tли",
        "éLAN": "Élan",
        "": "",
        None: None,
    }
    capitalized = evaluate(
        spark,
        "name string",
        [(name,) for name in cases],
        text.capitalize_words(col("name")),
    )
    assert capitalized == list(cases.values())


def test_full_name_requires_non_null_first_and_last_name(spark):
    rows = [("Ana", "Li"), ("Ana", None), ("", "Li")]
    assert evaluate(
        spark, "first_name string, last_name string", rows, text.full_name()
    ) == ["Ana Li", None, " Li"]


def test_attribute_hash_uses_canonical_format_for_each_type(spark):
    df = make_df(
        spark,
        "a string, b boolean, c date, d decimal(5,2)",
        [("é|", True, date(2024, 2, 9), Decimal("0.5")), (None, None, None, None)],
    )
    hashes = [
        value for (value,) in df.select(text.hash_attributes(df, "abcd")).collect()
    ]
    assert hashes == [
        hashlib.md5(payload.encode()).hexdigest()
        for payload in ("é||Y|2024-02-09|0.50", "|N||")
    ]


@pytest.mark.parametrize("start_month", [1, 4, 11])
def test_calendar_attributes_match_python_datetime(spark, start_month):
    date_col = col("full_date")
    calendar_df = date_spine(spark, date(2023, 12, 25), date(2025, 1, 8))
    calendar_df = calendar_df.withColumns(
        dates.calendar_attributes(date_col, start_month)
    )
    rows = calendar_df.withColumns(
        {
            "end": dates.fiscal_quarter_end(
                col("fiscal_year"), col("fiscal_quarter"), start_month
            ),
            "next_end": dates.fiscal_quarter_end_for_date(date_col, start_month),
        }
    ).collect()
    assert [row.full_date for row in rows] == [
        date(2023, 12, 25) + timedelta(offset) for offset in range(381)
    ]
    for row in rows:
        year, month = divmod(
            row.full_date.year * 12 + row.full_date.month - 1 + (13 - start_month) % 12,
            12,
        )
        assert (row.fiscal_year, row.fiscal_quarter) == (year, month // 3 + 1)
        assert (
            f"{row.date_key} {row.day_of_week} {row.day_name} {row.month_name} {row.week_of_year:02}"
            == (f"{row.full_date:%Y%m%d %w %a %b %V}")
        )
        assert row.is_weekend == (row.full_date.weekday() >= 5)
        next_quarter_start = row.end + timedelta(1)
        assert row.end == row.next_end and 0 <= (row.end - row.full_date).days < 92
        assert (
            next_quarter_start.day == 1
            and (next_quarter_start.month - start_month) % 3 == 0
        )


def test_timestamp_functions_ignore_session_time_zone(spark):
    rows = [
        (datetime(2021, 3, 14, 2, 30, 0, 500),),
        (datetime(9999, 12, 31, 23, 59, 59),),
        (None,),
    ]
    assert evaluate(spark, "t timestamp_ntz", rows, dates.timestamp_text(col("t"))) == [
        "2021-03-14 02:30:00.000500",
        "9999-12-31 23:59:59.000000",
        None,
    ]
    elapsed = dates.seconds_between(
        dates.timestamp_ntz_literal(date(2021, 3, 14)), col("t")
    )
    assert evaluate(spark, "t timestamp_ntz", [(datetime(2021, 3, 15),)], elapsed) == [
        86_400
    ]


def reference_quotient(
    dividend: Decimal, divisor: Decimal, scale: int
) -> Decimal | None:
    context = Context(prec=200, rounding=ROUND_HALF_UP)
    return (
        context.quantize(context.divide(dividend, divisor), Decimal(1).scaleb(-scale))
        if divisor
        else None
    )


def random_decimals(scale: int, count: int, seed: int) -> list[Decimal]:
    rng = random.Random(seed)
    return [
        Decimal(rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(0, 18))).scaleb(
            -scale
        )
        for _ in range(count)
    ]


def test_percent_rounds_half_up_without_double_rounding(spark):
    boundary_cases = [
        ("0.01", "200"),
        ("-0.01", "200"),
        ("0.01", "-200"),
        ("499999999999.99", "9999999999999800.01"),
    ]
    pairs = [tuple(map(Decimal, pair)) for pair in boundary_cases]
    pairs += zip(random_decimals(2, 2000, seed=1), random_decimals(2, 2000, seed=2))
    actual = evaluate(
        spark,
        "a decimal(18,2), b decimal(18,2)",
        pairs,
        money.percent(col("a"), col("b")),
    )
    assert actual[:4] == [
        Decimal("0.01"),
        Decimal("-0.01"),
        Decimal("-0.01"),
        Decimal("0.00"),
    ]
    assert actual == [
        reference_quotient(numerator * 100, denominator, 2)
        for numerator, denominator in pairs
    ]


def test_currency_conversions_and_inverse_rates_are_exact(spark):
    rates = [Decimal("0.781"), Decimal("200000000"), *random_decimals(8, 2000, seed=3)]
    pairs = list(zip(random_decimals(2, len(rates), seed=4), rates))
    schema = "amount decimal(18,2), rate decimal(18,8)"
    inverse_rates = evaluate(spark, schema, pairs, money.inverse_rate(col("rate")))
    assert inverse_rates[:2] == [Decimal("1.28040973"), Decimal("0.00000001")]
    assert inverse_rates == [reference_quotient(Decimal(1), rate, 8) for rate in rates]
    base_amounts = evaluate(
        spark, schema, pairs, money.to_base_currency(col("amount"), col("rate"))
    )
    assert base_amounts == [
        reference_quotient(amount, rate, 2) for amount, rate in pairs
    ]


def test_split_record_parses_only_well_formed_records(spark):
    # The malformed lines are synthetic.
    cases = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","say ""x""","","l1\nl2"': ["a,b", 'say "x"', "", "l1\nl2"],
        '"' + '"",' * 50_000 + '"': ['",' * 50_000],
        "": [""],
        'a"b,c': None,
        '"a"b,c': None,
        ' "a",c': None,
        '"open,c': None,
        "a\nb": None,
        None: None,
    }
    fields = evaluate(
        spark, "line string", [(line,) for line in cases], split_record(col("line"))
    )
    assert fields == list(cases.values())


@pytest.mark.parametrize(
    ("name", "accepted", "refused"),
    [
        (
            "fiscal_year",
            {"007": 7, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "+1", "1 ", "1\n", "1.0", "٣"],
        ),
        (
            "budget_amount",
            {
                "-0.005": Decimal("-0.01"),
                "0" * 50 + "1." + "4" * 60: Decimal("1.44"),
                "0." + "0" * 60 + "9": 0,
            },
            ["1e3", ".5", "5.", "9999999999999999.995", "1" * 60, "NaN"],
        ),
        (
            "approved_date",
            {"0001-01-01": date(1, 1, 1)},
            ["0000-01-01", "2023-02-29", "2024-1-05", "2024-01-05 00:00:00"],
        ),
        (
            "src_updated_at",
            {
                "2024-01-05": datetime(2024, 1, 5),
                "2024-01-05 01:02:03.999999999": datetime(2024, 1, 5, 1, 2, 3, 999999),
            },
            [
                "2024-01-05 24:00:00",
                "2024-01-05 23:59:60",
                "2024-01-05T01:02:03",
                "2024-01-05 01:02:03.1234567890",
            ],
        ),
        ("currency_code", {"é😀 ": "é😀 "}, ["ZEQQ"]),
    ],
)
def test_fields_are_parsed_and_validated_against_schema(spark, name, accepted, refused):
    column = SCHEMAS["budget_items_raw"][name]
    value = col("value")
    valid_rows = [(field,) for field in [*accepted, ""]]
    assert evaluate(spark, "value string", valid_rows, parse_field(value, column)) == [
        *accepted.values(),
        None,
    ]
    is_valid = evaluate(
        spark,
        "value string",
        valid_rows + [(field,) for field in refused],
        is_valid_field(value, column),
    )
    assert is_valid == [True] * len(valid_rows) + [False] * len(refused)
