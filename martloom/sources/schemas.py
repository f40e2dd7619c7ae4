"""Schemas and business keys of the input tables. Every column is nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from martloom.functions.delimited import MAX_LENGTH

TEXT = StringType()
INTEGER = LongType()
FLAG = BooleanType()
DAY = DateType()
TIME = TimestampNTZType()


def _build_table_schema(**columns: DataType) -> StructType:
    """Build a schema, storing varchar lengths as metadata for loads to validate, since DataFrames do not enforce them."""
    return StructType(
        [
            (
                StructField(name, TEXT, metadata={MAX_LENGTH: data_type.length})
                if isinstance(data_type, VarcharType)
                else StructField(name, data_type)
            )
            for name, data_type in columns.items()
        ]
    )


def _build_feed_schema(**columns: DataType) -> StructType:
    """Build a feed schema: row IDs, then the business columns, then the source update and load timestamps."""
    return _build_table_schema(
        raw_sk=INTEGER, raw_row_id=TEXT, **columns, src_updated_at=TIME, load_ts=TIME
    )


SCHEMAS = {
    "employees_raw": _build_feed_schema(
        employee_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        ethnicity=TEXT,
        date_of_birth=DAY,
        hire_date=DAY,
        termination_date=DAY,
        employment_status=TEXT,
        employment_type=TEXT,
        email=TEXT,
    ),
    "departments_raw": _build_feed_schema(
        department_id=TEXT,
        department_name=TEXT,
        cost_center=TEXT,
        business_unit=TEXT,
        manager_employee_id=TEXT,
        active_flag=FLAG,
    ),
    "jobs_raw": _build_feed_schema(
        job_id=TEXT,
        job_title=TEXT,
        job_family=TEXT,
        job_level=TEXT,
        exempt_flag=FLAG,
        grade_band=TEXT,
        fte_standard_hours=DecimalType(5, 2),
    ),
    "employee_job_events_raw": _build_feed_schema(
        employee_id=TEXT,
        effective_date=DAY,
        job_id=TEXT,
        department_id=TEXT,
        manager_employee_id=TEXT,
        location_code=TEXT,
        event_type=TEXT,
    ),
    "compensation_events_raw": _build_feed_schema(
        employee_id=TEXT,
        effective_date=DAY,
        salary_amount=DecimalType(12, 2),
        bonus_target_pct=DecimalType(5, 2),
        currency_code=TEXT,
        change_reason=TEXT,
    ),
    "budget_items_raw": _build_feed_schema(
        budget_id=TEXT,
        fiscal_year=INTEGER,
        fiscal_quarter=INTEGER,
        cost_center_id=TEXT,
        account_id=TEXT,
        budget_amount=DecimalType(18, 2),
        actual_amount=DecimalType(18, 2),
        currency_code=VarcharType(3),
        budget_version=TEXT,
        approved_by=TEXT,
        approved_date=DAY,
    ),
    "cost_centers_raw": _build_feed_schema(
        cost_center_id=TEXT,
        cost_center_name=TEXT,
        department_code=TEXT,
        division=TEXT,
        manager_name=TEXT,
        budget_owner=TEXT,
        active_flag=FLAG,
    ),
    "gl_accounts_raw": _build_feed_schema(
        account_id=TEXT,
        account_name=TEXT,
        account_type=TEXT,
        account_category=TEXT,
        parent_account_id=TEXT,
        normal_balance=TEXT,
        active_flag=FLAG,
    ),
    "date_dimension_raw": _build_table_schema(
        raw_sk=INTEGER,
        date_key=INTEGER,
        full_date=DAY,
        day_of_week=INTEGER,
        day_name=TEXT,
        day_of_month=INTEGER,
        day_of_year=INTEGER,
        week_of_year=INTEGER,
        month_number=INTEGER,
        month_name=TEXT,
        quarter_number=INTEGER,
        quarter_name=TEXT,
        year_number=INTEGER,
        fiscal_year=INTEGER,
        fiscal_quarter=INTEGER,
        is_weekend=FLAG,
        is_holiday=FLAG,
        holiday_name=TEXT,
        load_ts=TIME,
    ),
    "country_codes_raw": _build_table_schema(
        raw_sk=INTEGER,
        country_code_iso2=VarcharType(2),
        country_code_iso3=VarcharType(3),
        country_name=TEXT,
        continent=TEXT,
        region=TEXT,
        sub_region=TEXT,
        currency_code=VarcharType(3),
        currency_name=TEXT,
        active_flag=FLAG,
        src_updated_at=TIME,
        load_ts=TIME,
    ),
    "currency_rates_raw": _build_feed_schema(
        rate_date=DAY,
        base_currency=VarcharType(3),
        target_currency=VarcharType(3),
        exchange_rate=DecimalType(18, 8),
        source_system=TEXT,
    ),
    "landing_lines": _build_table_schema(
        line_id=INTEGER,
        target_table=TEXT,
        file_name=TEXT,
        line_text=TEXT,
        received_at=TIME,
    ),
}

BUSINESS_KEYS = {
    "employees_raw": ("employee_id",),
    "departments_raw": ("department_id",),
    "jobs_raw": ("job_id",),
    "employee_job_events_raw": ("employee_id", "effective_date"),
    "compensation_events_raw": ("employee_id", "effective_date"),
    "budget_items_raw": ("budget_id",),
    "cost_centers_raw": ("cost_center_id",),
    "gl_accounts_raw": ("account_id",),
    "date_dimension_raw": ("date_key",),
    "country_codes_raw": ("country_code_iso2",),
    "currency_rates_raw": ("rate_date", "base_currency", "target_currency"),
}
