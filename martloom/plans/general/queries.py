"""Calendar, country and exchange-rate queries over a directory of raw tables.

Queries that persist a table write to ``output_root``, which defaults to a new shared scratch directory.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.defaults import REPORTING_CURRENCY
from martloom.plans.general.models import CALENDAR, General, extend_calendar
from martloom.plans.general.rates import expand_to_daily_rates, build_rate_intervals
from martloom.plans.refresh import publish_mart
from martloom.sources.raw import import_raw
from martloom.sources.scratch import new_scratch_path
from martloom.sources.store import Store


def calendar_load(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2026, 12, 31),
    load_ts: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Append a date range to a stored copy of the raw calendar and return the appended rows."""
    version = Store(spark, output_root or new_scratch_path(spark, "calendar")).current()
    import_raw(version, data_dir, [CALENDAR])
    appended_df = extend_calendar(version, first_day, last_day, load_ts)
    version.publish()
    return appended_df


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded row for each date, so holidays from later loads take effect."""
    return General.from_folder(spark, data_dir).date_dimension


def d_date(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the date dimension, with flags for the first and last day of each month."""
    return publish_mart(General, "d_date", spark, data_dir, output_root)


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest active version of each country."""
    return General.from_folder(spark, data_dir).country_codes


def d_country(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the country dimension: latest active versions, with surrogate keys assigned in ISO code order."""
    return publish_mart(General, "d_country", spark, data_dir, output_root)


def country_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries with their currency code and name, sorted by continent and country name."""
    return General.from_folder(spark, data_dir).country_directory


def currency_rates_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded quote for each date and currency pair."""
    return General.from_folder(spark, data_dir).currency_rates_latest


def currency_rates_with_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quotes together with their inverse currency pairs."""
    return General.from_folder(spark, data_dir).currency_rates_with_inverse


def currency_rates_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rates with a FROM/TO currency pair label, latest date first."""
    return General.from_folder(spark, data_dir).currency_rates_summary


def currency_rates_preview(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the first ``count`` rows of the rate summary, to spot-check the latest quotes after a load."""
    return currency_rates_summary(spark, data_dir).limit(count)


def currency_rates_daily(
    spark: SparkSession, data_dir: str, currency: str = REPORTING_CURRENCY
) -> DataFrame:
    """Return a rate per currency and calendar date, forward-filling dates that have no quote."""
    general = General.from_folder(spark, data_dir)
    return expand_to_daily_rates(
        build_rate_intervals(general.currency_rates_latest, currency),
        general.date_dimension,
    )
