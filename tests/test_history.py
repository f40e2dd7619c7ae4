"""Test SCD Type 2 histories, effective intervals and point-in-time joins on handwritten cases."""

from datetime import date, datetime, timedelta

import pytest

from martloom.operators.history import CloseOn, build_scd2_history, with_change_hash
from martloom.operators.intervals import point_in_time_join
from martloom.operators.latest import latest_per_key
from martloom.operators.spells import build_effective_intervals, overlay
from tests.support import to_multiset, make_df

OPEN_END_TS = datetime(9999, 12, 31, 23, 59, 59)
RECORD_SCHEMA = "id string, value string, src_updated_at timestamp_ntz, load_ts timestamp_ntz, raw_row_id string, raw_sk long"


def make_timestamp(day: int, seconds: float = 0) -> datetime:
    return datetime(2024, 1, day) + timedelta(seconds=seconds)


def build_test_history(spark, cases, close_on=CloseOn.NEXT_RECORD):
    """Build an SCD2 history from ``cases``, which maps each id to (value, timestamp) pairs in arrival order."""
    changes = [
        (key, value, updated_at)
        for key, records in cases.items()
        for value, updated_at in records
    ]
    records_df = make_df(
        spark,
        RECORD_SCHEMA,
        [(*change, None, None, raw_sk) for raw_sk, change in enumerate(changes)],
    )
    return build_scd2_history(with_change_hash(records_df, ["value"]), "id", close_on)


CASES = {
    "resent": [("A", make_timestamp(1)), ("A", make_timestamp(5))],
    "gap": [
        ("A", make_timestamp(1)),
        ("A", make_timestamp(5)),
        ("B", make_timestamp(9)),
    ],
    "redelivered": [("A", make_timestamp(1)), ("A", make_timestamp(1))],
    "undone": [
        ("A", make_timestamp(1)),
        ("A", make_timestamp(3)),
        ("B", make_timestamp(2)),
    ],
    "same instant": [("A", make_timestamp(1)), ("B", make_timestamp(1))],
    "untimed": [("A", None), ("B", None), ("C", make_timestamp(4, 60))],
    "hasty": [("A", make_timestamp(4)), ("B", make_timestamp(4, 0.5))],
}


def test_any_later_record_closes_a_version(spark):
    assert to_multiset(
        build_test_history(spark, CASES).select(
            "id", "value", "valid_from", "valid_to", "is_current"
        )
    ) == to_multiset(
        [
            ("resent", "A", make_timestamp(1), make_timestamp(5, -1), False),
            ("gap", "A", make_timestamp(1), make_timestamp(5, -1), False),
            ("gap", "B", make_timestamp(9), OPEN_END_TS, True),
            ("redelivered", "A", make_timestamp(1), OPEN_END_TS, True),
            ("undone", "A", make_timestamp(1), make_timestamp(2, -1), False),
            ("undone", "B", make_timestamp(2), make_timestamp(3, -1), False),
            ("undone", "A", make_timestamp(3), OPEN_END_TS, True),
            ("same instant", "A", make_timestamp(1), make_timestamp(1, -1), False),
            ("same instant", "B", make_timestamp(1), OPEN_END_TS, True),
            ("untimed", "A", None, None, False),
            ("untimed", "B", None, make_timestamp(4, 59), False),
            ("untimed", "C", make_timestamp(4, 60), OPEN_END_TS, True),
            ("hasty", "A", make_timestamp(4), make_timestamp(4, -0.5), False),
            ("hasty", "B", make_timestamp(4, 0.5), OPEN_END_TS, True),
        ]
    )


def test_gapless_history_has_one_current_version_per_key(spark):
    rows = build_test_history(spark, CASES, CloseOn.NEXT_CHANGE).collect()
    assert sorted(row.id for row in rows if row.is_current) == sorted(CASES)
    assert [row.valid_to for row in rows if (row.id, row.value) == ("gap", "A")] == [
        make_timestamp(9, -1)
    ]


@pytest.mark.parametrize("clamp", [True, False])
def test_point_in_time_join_returns_one_row_per_event(spark, clamp):
    early_date = date(2020, 1, 1)
    expected = [
        ("gap", date(2024, 1, 4), "A"),
        ("gap", date(2024, 1, 5), None),
        ("gap", date(2024, 1, 9), "B"),
        ("gap", None, None),
        ("gap", early_date, "A" if clamp else None),
        ("same instant", early_date, "B" if clamp else None),
        ("untimed", date(2024, 1, 4), "C" if clamp else None),
        ("hasty", early_date, None),
        ("unknown", early_date, None),
        (None, early_date, None),
    ]
    events_df = make_df(
        spark, "boss string, day date", [event[:2] for event in expected]
    )
    history_df = build_test_history(spark, CASES)
    joined_df = point_in_time_join(
        events_df, history_df, "boss", "day", ["value"], history_key="id", clamp=clamp
    )
    assert to_multiset(joined_df) == to_multiset(expected)


def test_latest_per_key_treats_null_as_greatest_and_orders_strings_lexicographically(
    spark,
):
    rows = [("a", 2, "x"), ("a", None, "y"), (None, 1, "9"), (None, 1, "10")]
    latest_df = latest_per_key(
        make_df(spark, "id string, n int, label string", rows), ["id"], ["n", "label"]
    )
    assert to_multiset(latest_df) == to_multiset([("a", None, "y"), (None, 1, "9")])


def test_null_dates_sort_first_and_future_events_are_current(spark):
    events_df = make_df(
        spark,
        "id string, day date",
        [("a", date(2099, 1, 1)), ("a", None), ("b", None)],
    )
    assert to_multiset(
        build_effective_intervals(events_df, "id", "day")
    ) == to_multiset(
        [
            ("a", None, date(2098, 12, 31), False),
            ("a", date(2099, 1, 1), date.max, True),
            ("b", None, date.max, True),
        ]
    )


def test_overlay_starts_once_all_timelines_have_started_and_preserves_nulls(spark):
    jan_1, jan_2, jan_3 = (date(2024, 1, day) for day in (1, 2, 3))
    jobs_df = make_df(
        spark,
        "id string, day date, job string",
        [("a", jan_1, "x"), ("a", jan_3, None), ("b", jan_1, "y")],
    )
    pay_df = make_df(
        spark, "id string, day date, pay int", [("a", jan_2, 10), ("a", jan_3, 20)]
    )
    assert to_multiset(overlay("id", "day", jobs_df, pay_df)) == to_multiset(
        [("a", jan_2, jan_2, "x", 10), ("a", jan_3, date.max, None, 20)]
    )
