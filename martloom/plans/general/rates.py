"""Exchange-rate transformations: inverse pairs, validity intervals and forward-filled daily rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, min_by, unix_date

from martloom.functions.money import inverse_rate
from martloom.operators.intervals import join_points_to_ranges
from martloom.operators.spells import build_effective_intervals


def with_inverse_pairs(quotes: DataFrame) -> DataFrame:
    """Explode each quote into a direct row and, if its two currencies differ, an inverse row.

    Adds ``from_currency``, ``to_currency``, ``rate``, ``inverse_rate`` and ``is_reversed``. The
    quotes are scanned once, and no cross rates are derived.
    """
    is_reversed = expr(
        "explode(if(base_currency <> target_currency, array(false, true), array(false)))"
    )
    exploded_df = quotes.withColumn(
        "_inverse", inverse_rate(col("exchange_rate"))
    ).withColumn("is_reversed", is_reversed)
    return exploded_df.selectExpr(
        "* except (base_currency, target_currency, exchange_rate, _inverse)",
        "if(is_reversed, target_currency, base_currency) as from_currency",
        "if(is_reversed, base_currency, target_currency) as to_currency",
        "if(is_reversed, _inverse, exchange_rate) as rate",
        "if(is_reversed, exchange_rate, _inverse) as inverse_rate",
    )


def select_two_way_rates(pairs_df: DataFrame) -> DataFrame:
    """Select the published columns from the output of ``with_inverse_pairs``."""
    return pairs_df.select(
        "rate_date",
        "from_currency",
        "to_currency",
        "rate",
        "inverse_rate",
        "source_system",
    )


def build_rate_intervals(quotes: DataFrame, base_currency: str) -> DataFrame:
    """Return each other currency's rate per unit of ``base_currency``, valid from ``first_day`` to ``last_day``.

    ``quotes`` must have one row per date and pair. Only positive rates with a date are used. A direct quote
    takes precedence over an inverse one on the same date. A rate stays valid until the next, with no expiry.
    """
    base_quotes_df = quotes.where(
        (col("base_currency") == base_currency)
        | (col("target_currency") == base_currency)
    )
    valid_df = with_inverse_pairs(base_quotes_df).where(
        (col("from_currency") == base_currency)
        & (col("to_currency") != base_currency)
        & expr("rate > 0 and rate_date is not null")
    )
    # A currency has at most two quotes per day, so the aggregation and interval steps can share one shuffle by currency.
    daily_rates = valid_df.repartition("to_currency").groupBy(
        "to_currency", "rate_date"
    )
    daily_rates = daily_rates.agg(min_by("rate", "is_reversed").alias("rate"))
    return build_effective_intervals(
        daily_rates, "to_currency", "rate_date"
    ).selectExpr(
        "to_currency as currency_code",
        "valid_from as rate_date",
        "rate",
        "valid_from as first_day",
        "valid_to as last_day",
    )


def expand_to_daily_rates(rates_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Expand the output of ``build_rate_intervals`` to one row per currency and date, with the rate's age in days."""
    start_day, end_day, calendar_day = (
        unix_date(col(name)) for name in ("first_day", "last_day", "full_date")
    )
    return join_points_to_ranges(
        rates_df,
        start_day,
        end_day,
        calendar_df.select("full_date").distinct(),
        calendar_day,
    ).selectExpr(
        "currency_code",
        "full_date",
        "rate_date",
        "rate",
        "bigint(datediff(full_date, rate_date)) as age_days",
    )
