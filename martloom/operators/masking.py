"""PII column tagging and tag-based masking.

Tags are stored in column metadata, which Spark preserves in Parquet files. Masking rewrites values
for an extract or a view; it does not control access to the underlying files.
"""

from collections.abc import Iterable, Mapping
from enum import Enum
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct
from pyspark.sql.types import StringType, StructField

CATEGORY = "PII_CATEGORY"
CLASSIFICATION = "PII_CLASSIFICATION"

CONFIDENTIAL = "CONFIDENTIAL"
SENSITIVE = "SENSITIVE"

MASK = "****"


class PiiTag(NamedTuple):
    """A column's PII category and the classification that determines how it is masked."""

    category: str
    classification: str


class AccessLevel(Enum):
    """A reader's level of access to PII."""

    FULL = "full"
    PARTIAL = "partial"
    NONE = "none"


def strictest_tag(tags: Iterable[PiiTag]) -> PiiTag:
    """Return the most restrictive tag, for a column derived from columns with these tags."""
    return max(tags, key=lambda tag: tag.classification != CONFIDENTIAL)


def _labels(tag: PiiTag) -> dict[str, str]:
    return {CATEGORY: tag.category, CLASSIFICATION: tag.classification}


def tag_columns(df: DataFrame, tags: Mapping[str, PiiTag]) -> DataFrame:
    """Attach tags to the columns of ``df`` that are named in ``tags``. Values are unchanged."""
    existing_tags = get_column_tags(df)
    tagged_cols = {
        field.name: col(field.name).alias(
            field.name, metadata=field.metadata | _labels(tags[field.name])
        )
        for field in df.schema
        if field.name in tags and existing_tags.get(field.name) != tags[field.name]
    }
    return df.withColumns(tagged_cols) if tagged_cols else df


def get_column_tags(df: DataFrame) -> dict[str, PiiTag]:
    """Return the PII tags of ``df``, keyed by column name."""
    return {
        field.name: PiiTag(field.metadata.get(CATEGORY), field.metadata[CLASSIFICATION])
        for field in df.schema
        if CLASSIFICATION in field.metadata
    }


def build_mask_sql(field: StructField, access: AccessLevel) -> str:
    """Build the SQL expression that masks a column for the given ``access`` level, preserving its type.

    Confidential strings keep their first character with partial access and are fully masked with no
    access. All other tagged values become null. Nulls stay null.
    """
    if access is AccessLevel.FULL or CLASSIFICATION not in field.metadata:
        return f"`{field.name}`"
    if field.metadata[CLASSIFICATION] != CONFIDENTIAL or not isinstance(
        field.dataType, StringType
    ):
        return f"cast(null as {field.dataType.simpleString()})"
    return f"concat(left(`{field.name}`, {1 if access is AccessLevel.PARTIAL else 0}), '{MASK}')"


def mask(df: DataFrame, access: AccessLevel) -> DataFrame:
    """Mask every tagged column, preserving rows, column types and tags."""
    masked_cols = {
        field.name: expr(build_mask_sql(field, access)).alias(
            field.name, metadata=field.metadata
        )
        for field in df.schema
        if CLASSIFICATION in field.metadata and access is not AccessLevel.FULL
    }
    return df.withColumns(masked_cols) if masked_cols else df


def audit_tags(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, tagged column and tag, with the column's non-null value count."""

    def audit_table(table_name: str, df: DataFrame) -> DataFrame:
        tags = get_column_tags(df)
        entries = [
            struct(
                lit(tag_name).alias("tag_name"),
                lit(tag_value).alias("tag_value"),
                lit(column).alias("column_name"),
                lit(table_name).alias("object_name"),
                col(column).alias("populated_count"),
            )
            for column, tag in tags.items()
            for tag_name, tag_value in _labels(tag).items()
        ]
        return df.agg(*[count(column).alias(column) for column in tags]).select(
            inline(array(*entries))
        )

    audits = [
        audit_table(table_name, df)
        for table_name, df in tables.items()
        if get_column_tags(df)
    ]
    if not audits:
        raise ValueError(f"No column is tagged in {', '.join(tables)}")
    return reduce(DataFrame.union, audits)
