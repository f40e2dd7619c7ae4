"""Exact decimal arithmetic for amounts and exchange rates. Rounding is half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, try_mod, when

TOTAL_TYPE = "decimal(38,2)"
RATE_TYPE = "decimal(18,8)"


def _divide_and_round(dividend: Column, divisor: Column, scale: int) -> Column:
    """Compute ``dividend / divisor`` without double rounding. Return null for a zero divisor.

    Spark's division rounds to the scale of its result type, and rounding that again can turn
    0.00499...9 into 0.01. Subtracting the remainder first truncates the quotient to ``scale + 1``
    decimal places, which Spark computes exactly.
    """
    step = divisor * lit(Decimal(1).scaleb(-scale - 1))
    return F.round(try_divide(dividend - try_mod(dividend, step), divisor), scale)


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts exactly at maximum precision to avoid overflow. Return null if there are no non-null values."""
    amount = col(amount) if isinstance(amount, str) else amount
    return F.sum(amount.cast(TOTAL_TYPE))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null if ``total`` is zero."""
    return _divide_and_round(
        part.cast("decimal(30,2)") * 100, total.cast("decimal(30,2)"), 2
    ).cast(TOTAL_TYPE)


def inverse_rate(rate: Column) -> Column:
    """Return the reciprocal of an exchange rate to eight decimal places, or null for a zero rate."""
    return _divide_and_round(lit(Decimal(1)), rate.cast(RATE_TYPE), 8).cast(RATE_TYPE)


def to_base_currency(amount: Column, rate: Column) -> Column:
    """Convert an amount to the base currency. ``rate`` is in source currency units per base unit."""
    return _divide_and_round(
        amount.cast("decimal(20,2)"), rate.cast(RATE_TYPE), 2
    ).cast(TOTAL_TYPE)


def budget_status(variance: Column) -> Column:
    """Classify a variance as OVER (positive), UNDER (negative) or ON_BUDGET (zero or null)."""
    return when(variance > 0, "OVER").when(variance < 0, "UNDER").otherwise("ON_BUDGET")
