"""Incrementally merge new raw rows into a staging table, at a cost that scales with the new rows."""

from pyspark.sql import DataFrame

from martloom.operators.reductions import LatestPerKey, Reduction
from martloom.sources.scratch import materialize_to_parquet, releasing_scratch
from martloom.sources.store import Version


def merge_into(
    version: Version, table: str, reduction: Reduction, raw_df: DataFrame
) -> None:
    """Upsert ``raw_df`` into ``table``, creating the table if needed. The merge is idempotent.

    Only rows for the keys in ``raw_df`` are written. Latest-per-key tables use merge-on-read: the
    latest new rows are appended without reading the table and deduplicated against existing rows at
    read time. History tables are scanned for the affected keys, whose versions are then rebuilt.
    Raw rows from earlier merges are not needed again.
    """
    with releasing_scratch(raw_df.sparkSession):
        if isinstance(reduction, LatestPerKey):
            version.overlay(
                table, reduction.build(raw_df), reduction.keys, reduction.order_by
            )
        elif table in version:
            affected_df = materialize_to_parquet(
                version.read(table, only=raw_df.select(reduction.key))
            )
            version.overlay(
                table, reduction.revise(affected_df, raw_df), [reduction.key]
            )
        else:
            version.overlay(table, reduction.build(raw_df), [reduction.key])
