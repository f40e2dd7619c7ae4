"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martloom import crosscheck
from martloom.session import setting
from martloom.sources.schemas import SCHEMAS
from martloom.sources.scratch import get_checkpoint_dir

Rows = Sequence[Mapping]


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _make_arrow_table(table: str, rows: Rows) -> pa.Table:
    """Build an Arrow table. Omitted columns are null, except the first, which defaults to the 1-based row number."""
    schema = to_arrow_schema(SCHEMAS[table])
    return pa.Table.from_pylist(
        [
            {schema.names[0]: row_number, **row}
            for row_number, row in enumerate(rows, 1)
        ],
        schema,
    )


def make_raw_df(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(table, rows), SCHEMAS[table])


def write_tables(input_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every input table to ``input_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    input_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            _make_arrow_table(table, tables.get(table, [])),
            input_dir / f"{table}.parquet",
        )
    return str(input_dir)


def write_feed_file(input_dir: Path, table: str, rows: Rows, without: str = "") -> None:
    """Atomically add a Parquet file to a table's feed, optionally dropping the column named by ``without``."""
    feed_dir = input_dir / f"{table}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(table, rows).drop_columns(without or []),
        feed_dir / ".arriving",
    )
    (feed_dir / ".arriving").rename(feed_dir / f"{uuid4().hex}.parquet")


def list_scratch_files(spark: SparkSession) -> set[Path]:
    return {
        path
        for path in Path(get_checkpoint_dir(spark).removeprefix("file:")).rglob("*")
        if path.is_file()
    }


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset for order-insensitive comparison. Floats are rounded to 11 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{value:.11g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'")
    return connection


def run_reference_sql(input_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in ``input_dir``."""
    with connect_duckdb(input_dir) as connection:
        return connection.sql(crosscheck.statement(query_name)).to_arrow_table()


def assert_matches_sql(df: DataFrame, input_dir: str, query_name: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the named reference SQL query."""
    actual = df.toArrow()
    expected = run_reference_sql(input_dir, query_name)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows, expected_rows = (
        to_multiset(row.values() for row in table.to_pylist())
        for table in (actual, expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"{query_name}: extra {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def get_formatted_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total uncompressed size of the shuffled rows, in bytes."""

    def sum_exchange_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_exchange_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        measured_df = df.select("*")
        measured_df.collect()
    return sum_exchange_bytes(measured_df._jdf.queryExecution().executedPlan())
