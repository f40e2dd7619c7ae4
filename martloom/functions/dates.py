"""Calendar and fiscal date arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    date_add,
    dayname,
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    floor,
    isnull,
    last_day,
    lit,
    make_date,
    month,
    monthname,
    pmod,
    rpad,
    weekofyear,
    when,
)

from martloom.defaults import FISCAL_START_MONTH


def timestamp_ntz_literal(moment: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a datetime, or from a date at midnight."""
    return expr(f"timestamp_ntz '{moment.isoformat()}'")


def loaded_before(cutoff: date) -> Column:
    """Check whether a raw row was loaded before ``cutoff``. True if ``load_ts`` is null."""
    return isnull("load_ts") | (col("load_ts") < timestamp_ntz_literal(cutoff))


def timestamp_text(moment: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

    ``date_format`` converts through the session time zone and shifts times that fall into a
    daylight-saving gap, so this casts to string and pads the fractional seconds instead.
    """
    text = moment.cast("string")
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )


def ceil_to_date(moment: Column) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    date_col = moment.cast("date")
    return when(date_col.cast("timestamp_ntz") == moment, date_col).otherwise(
        date_add(date_col, 1)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds, including the fractional part, between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(20,6)")


def month_index(date_col: Column) -> Column:
    """Return an integer index that increases by one each calendar month."""
    return F.year(date_col) * 12 + month(date_col) - 1


def calendar_years_between(start: Column, end: Column) -> Column:
    """Count the year boundaries crossed, so 31 December to 1 January is one year."""
    return (F.year(end) - F.year(start)).cast("long")


def fiscal_year(date_col: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """Return the fiscal year of a date, named for the calendar year in which it ends."""
    year = F.year(date_col).cast("long")
    return (
        year
        if start_month == 1
        else year + (month(date_col) >= start_month).cast("long")
    )


def fiscal_quarter(date_col: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """Return the fiscal quarter of a date, from 1 to 4."""
    return floor(pmod(month(date_col) - start_month, lit(12)) / 3) + 1


def fiscal_quarter_end(
    year: Column, quarter: Column, start_month: int = FISCAL_START_MONTH
) -> Column:
    """Return the last day of a fiscal quarter, or null unless the year is 1900 to 9999 and the quarter 1 to 4."""
    closing_month = make_date(year, lit(start_month - 1 or 12), lit(1))
    is_valid = year.between(1900, 9999) & quarter.between(1, 4)
    return when(is_valid, last_day(add_months(closing_month, (quarter - 4) * 3)))


def fiscal_quarter_end_for_date(
    date_col: Column, start_month: int = FISCAL_START_MONTH
) -> Column:
    """Return the last day of the fiscal quarter that contains ``date_col``."""
    return last_day(
        add_months(date_col, pmod(start_month - 1 - month(date_col), lit(3)))
    )


def calendar_attributes(
    date_col: Column, start_month: int = FISCAL_START_MONTH
) -> dict[str, Column]:
    """Build the date dimension columns. Sunday is weekday 0, weeks are ISO weeks, and ``is_holiday`` is always false."""
    weekday = dayofweek(date_col) - 1
    return {
        "date_key": F.year(date_col) * 10_000
        + month(date_col) * 100
        + dayofmonth(date_col),
        "day_of_week": weekday,
        "day_name": dayname(date_col),
        "day_of_month": dayofmonth(date_col),
        "day_of_year": dayofyear(date_col),
        "week_of_year": weekofyear(date_col),
        "month_number": month(date_col),
        "month_name": monthname(date_col),
        "quarter_number": F.quarter(date_col),
        "quarter_name": concat(lit("Q"), F.quarter(date_col)),
        "year_number": F.year(date_col),
        "fiscal_year": fiscal_year(date_col, start_month),
        "fiscal_quarter": fiscal_quarter(date_col, start_month),
        "is_weekend": weekday.isin(0, 6),
        "is_holiday": lit(False),
        "holiday_name": lit(None).cast("string"),
    }


def month_boundary_flags(date_col: Column, day_of_month: Column) -> dict[str, Column]:
    """Derive month-start and month-end flags from a stored day of month. A flag is false if its input is null."""
    return {
        "is_month_start": day_of_month.eqNullSafe(1),
        "is_month_end": coalesce(
            day_of_month == dayofmonth(last_day(date_col)), lit(False)
        ),
    }
