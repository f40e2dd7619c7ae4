"""Default business settings for jobs. Callers can override them."""

from datetime import date

AS_OF = date(2024, 1, 1)
"""The reporting date. Tenure, years of service and payroll rates are calculated as of this date."""

FISCAL_YEAR = 2024
"""The fiscal year that the reporting date falls in."""

BOOKS_CLOSED_DATE = date(2023, 1, 1)
"""Rows loaded before this date were known when the previous year's books closed."""

REPORTING_CURRENCY = "ZEQ"

FISCAL_START_MONTH = 4
"""The fiscal year starts in April and is named for the calendar year it ends in."""
