"""Strict CSV parsing and validation.

Spark's CSV reader tolerates unescaped quotes, and its casts trim spaces and accept forms such as
``1e3``. Loads must reject such input, so records and values are validated against regexes first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

MAX_LENGTH = "max_length"
"""Field metadata key for the maximum length of a string column, in characters."""

# One RFC 4180 field. Possessive quantifiers keep matching linear on very long values.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
_RECORD_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_VALUE_PATTERNS = {
    LongType: r"-?\d++",
    DecimalType: r"-?\d++(?:\.\d++)?",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN
    + r"(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?)?",
}


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_record(line: Column) -> Column:
    """Split an RFC 4180 record into unquoted fields. Return null if the line is not exactly one record."""
    is_plain = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(is_plain, split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), transform(fields, _unquote)
    )


def is_free_text(schema_field: StructField) -> bool:
    """Check whether a column is a string with no length limit, and so accepts any value."""
    return (
        isinstance(schema_field.dataType, StringType)
        and MAX_LENGTH not in schema_field.metadata
    )


def is_valid_field(raw_value: Column, schema_field: StructField) -> Column:
    """Check whether a raw value conforms to ``schema_field``. An empty value is a valid null."""
    if isinstance(schema_field.dataType, StringType):
        return (
            lit(True)
            if is_free_text(schema_field)
            else length(raw_value) <= schema_field.metadata[MAX_LENGTH]
        )
    pattern = _VALUE_PATTERNS[type(schema_field.dataType)]
    return (raw_value == "") | (
        raw_value.rlike(rf"\A{pattern}\z")
        & raw_value.try_cast(schema_field.dataType).isNotNull()
    )


def parse_field(raw_value: Column, schema_field: StructField) -> Column:
    """Cast a validated raw value to its column's type. An empty value becomes null."""
    return when(raw_value != "", raw_value.try_cast(schema_field.dataType))
