"""Slowly changing dimension type 2 (SCD2) history: one row per record version, with its validity interval."""

from collections.abc import Callable, Sequence
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lag,
    lead,
    struct,
    when,
)

from martloom.functions.dates import timestamp_ntz_literal
from martloom.functions.text import hash_attributes
from martloom.operators.latest import latest_per_key
from martloom.operators.sequences import KeySequences, apply_to_sequences, is_last
from martloom.operators.skew import HotKeys

ARRIVAL_ORDER = ("load_ts", "raw_row_id", "raw_sk")
"""Tie-breaker columns for records with the same change timestamp. Nulls sort as the greatest value."""

OPEN_END = "9999-12-31 23:59:59"

_IS_CHANGED = "attr_hash is distinct from _previous_hash"


class CloseOn(Enum):
    """The kind of record that closes a version."""

    NEXT_RECORD = "next_record"
    """Any later record. An unchanged resend also closes it, leaving a gap or no current version."""

    NEXT_CHANGE = "next_change"
    """Only a record with changed attributes, so every key has exactly one current version."""


def with_change_hash(records: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Add ``change_ts`` (source timestamp, falling back to load timestamp) and ``attr_hash`` of the attributes."""
    return records.withColumns(
        {
            "change_ts": coalesce("src_updated_at", "load_ts"),
            "attr_hash": hash_attributes(records, attributes),
        }
    )


def _change_order() -> list[Column]:
    return [asc_nulls_first("change_ts"), *map(asc_nulls_last, ARRIVAL_ORDER)]


def _deduplicate_redeliveries(records: DataFrame, key: str) -> DataFrame:
    return latest_per_key(
        records, [key, "change_ts", "attr_hash"], ARRIVAL_ORDER, in_key_order=True
    )


def build_scd2_history(
    records: DataFrame,
    key: str,
    close_on: CloseOn = CloseOn.NEXT_RECORD,
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    keep_resends: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build SCD2 versions from the output of ``with_change_hash``.

    Redeliveries (same key, change timestamp and hash) are deduplicated. A record with the same hash
    as its predecessor is a resend and does not start a version. Adds these columns:

    - ``valid_from`` and ``valid_to``: an inclusive interval that ends one second before its successor.
    - ``is_current``: whether the interval is still open.
    - ``history_start``: the earliest ``valid_from`` among the key's versions.
    - ``is_version``: false for resends retained by ``keep_resends``. A persisted history needs
      them, because a late-arriving change can turn a resend into a version.

    Raw rows can also be passed, together with a ``prepare`` function. The expensive cleaning and
    hashing then runs after the shuffle, on evenly sized partitions, regardless of the input file layout.
    """

    def build_versions(df: DataFrame, sequences: KeySequences) -> DataFrame:
        df = _deduplicate_redeliveries(prepare(df), key)
        lag_exprs = {"_previous_hash": lag("attr_hash")}
        lead_exprs = {"_next_ts": lead("change_ts"), "is_current": is_last()}
        is_version = expr(_IS_CHANGED)
        if close_on is CloseOn.NEXT_RECORD:
            history = sequences.with_neighbours(df, lag_exprs | lead_exprs)
            history = history if keep_resends else history.where(is_version)
        else:
            lagged = sequences.with_neighbours(df, lag_exprs)
            history = sequences.with_neighbours(lagged.where(is_version), lead_exprs)
            if keep_resends:
                history = history.unionByName(
                    lagged.where(~is_version), allowMissingColumns=True
                )
        history = sequences.with_minimum(
            history, "history_start", when(is_version, col("change_ts"))
        )
        valid_to = expr(
            f"if(is_current, timestamp_ntz '{OPEN_END}', _next_ts - interval 1 second)"
        )
        version_cols = {
            "valid_from": col("change_ts"),
            "valid_to": valid_to,
            "is_version": is_version,
        }
        return history.withColumns(version_cols).drop("_previous_hash", "_next_ts")

    return apply_to_sequences(records, key, _change_order(), build_versions, hot)


def with_previous_version(
    records: DataFrame,
    key: str,
    attributes: Sequence[str],
    output_col: str,
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the records that start a version, with the previous version's attributes in ``output_col``.

    The added column is a struct, null for a key's first version. A reverted change (A to B to A)
    counts as two changes. See ``build_scd2_history`` for the other arguments.
    """

    def add_previous_attributes(df: DataFrame, sequences: KeySequences) -> DataFrame:
        df = _deduplicate_redeliveries(prepare(df), key)
        df = sequences.with_neighbours(df, {"_previous_hash": lag("attr_hash")})
        changed = df.where(_IS_CHANGED).drop("_previous_hash")
        return sequences.with_neighbours(
            changed, {output_col: lag(struct(*attributes))}
        )

    return apply_to_sequences(
        records, key, _change_order(), add_previous_attributes, hot
    )


def current_rows(history: DataFrame) -> DataFrame:
    """Return the current version of each key that has one."""
    return history.where("is_current")


def rows_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the versions valid at ``as_of``: at most one per key, since intervals never overlap."""
    return history.where(
        timestamp_ntz_literal(as_of).between(col("valid_from"), col("valid_to"))
    )
