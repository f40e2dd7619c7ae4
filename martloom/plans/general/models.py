"""The calendar, country and exchange-rate models."""

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, concat, desc_nulls_first, lit

from martloom.functions.dates import calendar_attributes, month_boundary_flags
from martloom.operators.numbering import with_surrogate_key
from martloom.operators.reductions import LatestPerKey
from martloom.plans.domain import Domain, select_business_columns
from martloom.plans.general.rates import select_two_way_rates, with_inverse_pairs
from martloom.sources.raw import append_raw, date_spine
from martloom.sources.schemas import BUSINESS_KEYS
from martloom.sources.store import Version

CALENDAR = "date_dimension_raw"
COUNTRIES = "country_codes_raw"
QUOTES = "currency_rates_raw"


def extend_calendar(
    version: Version, first_day: date, last_day: date, load_ts: datetime | None = None
) -> DataFrame:
    """Append one row per date in the range to the stored raw calendar and return the appended rows.

    Existing dates get an additional row, which supersedes the old one because it is loaded later.
    """
    dates_df = date_spine(version.store.spark, first_day, last_day)
    return append_raw(
        version,
        CALENDAR,
        dates_df.withColumns(calendar_attributes(col("full_date"))),
        load_ts,
    )


def _filter_active(countries: DataFrame) -> DataFrame:
    """Drop inactive rows before deduplication, so a deactivated country keeps its last active version."""
    return countries.where("active_flag")


class General(Domain):
    """Two dimensions and two reports built from the latest record of each date, country and quote."""

    name = "general"
    feeds = {
        CALENDAR: LatestPerKey(BUSINESS_KEYS[CALENDAR]),
        COUNTRIES: LatestPerKey(BUSINESS_KEYS[COUNTRIES], prepare=_filter_active),
        QUOTES: LatestPerKey(BUSINESS_KEYS[QUOTES]),
    }
    staging = (
        "date_dimension",
        "country_codes",
        "currency_rates_latest",
        "currency_rates_with_inverse",
    )
    mart_waves = (("d_date", "d_country"),)
    mart_feeds = {"d_date": (CALENDAR,), "d_country": (COUNTRIES,)}
    reports = ("country_directory", "currency_rates_summary")
    freshness = "24 hours"

    # Staging

    @cached_property
    def date_dimension(self) -> DataFrame:
        return select_business_columns(self.staged(CALENDAR))

    @cached_property
    def country_codes(self) -> DataFrame:
        return select_business_columns(self.staged(COUNTRIES))

    @cached_property
    def currency_rates_latest(self) -> DataFrame:
        return select_business_columns(self.staged(QUOTES))

    @cached_property
    def currency_rates_with_inverse(self) -> DataFrame:
        return select_two_way_rates(with_inverse_pairs(self.currency_rates_latest))

    # Marts

    @cached_property
    def d_date(self) -> DataFrame:
        return self.date_dimension.withColumns(
            month_boundary_flags(col("full_date"), col("day_of_month"))
        )

    @cached_property
    def d_country(self) -> DataFrame:
        return with_surrogate_key(
            self.country_codes.drop("is_active"), ["country_code_iso2"], "country_key"
        )

    # Reports

    @cached_property
    def country_directory(self) -> DataFrame:
        countries_df = (
            self.d_country if "d_country" in self.stored_marts else self.country_codes
        )
        currency_label = concat("currency_code", lit(" ("), "currency_name", lit(")"))
        return countries_df.select(
            "country_name",
            col("country_code_iso2").alias("iso2"),
            "continent",
            "region",
            currency_label.alias("currency"),
        ).orderBy(asc_nulls_last("continent"), asc_nulls_last("country_name"))

    @cached_property
    def currency_rates_summary(self) -> DataFrame:
        currency_pair = concat("from_currency", lit("/"), "to_currency").alias(
            "currency_pair"
        )
        rates_df = self.currency_rates_with_inverse.select(
            "rate_date", currency_pair, "rate", "source_system"
        )
        return rates_df.orderBy(
            desc_nulls_first("rate_date"), *map(asc_nulls_last, rates_df.columns[1:])
        )
