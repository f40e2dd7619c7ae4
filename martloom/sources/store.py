"""A versioned Parquet store with atomic multi-table commits on any file system.

Every write goes to a new, immutable folder. A version is a small JSON manifest that lists the
folders of each table, and creating that manifest commits the changes atomically. As a result,
readers never see a partial refresh, a failed job leaves the last version intact, and a snapshot
costs one file. A store supports only one writer at a time.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType

from martloom.operators.latest import latest_per_key
from martloom.operators.lookup import lookup_dimension, filter_by_keys
from martloom.session import run_concurrently
from martloom.sources.files import Folder, Journal

RESTORED_AS_KEY = "restored as"
"""The key in ``Version.notes`` for the version number published by the most recent restore."""

_LAYER = "_layer"
_FOLDERS_PER_FOLD = 16


class NotFound(LookupError):
    """Raised when the requested table, model or snapshot does not exist."""


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name, metadata=column.metadata)
        for column in schema
    ]
    return spark.range(1).select(null_columns).where("false")


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(f"{name!r} must consist of letters, digits, '_', '.' and '-'")
    return name


@dataclass
class Version:
    """A point-in-time view of a store's tables. Changes are local to this object until ``publish`` commits them."""

    store: "Store"
    number: int
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def _schema(self, table: str) -> StructType:
        if table not in self:
            raise NotFound(f"{self.store.root} has no table {table!r}")
        return StructType.fromJson(self.tables[table]["schema"])

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        spark = self.store.spark
        paths = map(self.store.locate, folders)
        return (
            spark.read.schema(schema).parquet(*paths)
            if folders
            else empty_table(spark, schema)
        )

    def _live_rows(
        self, table: str, folders: Sequence[str], only: DataFrame | None = None
    ) -> DataFrame:
        """Read the given folders of a table, dropping rows superseded by an ``overlay`` in those folders."""
        schema = self._schema(table)
        entry = self.tables[table]
        keys = entry.get("keys")
        order_by = entry.get("order_by")
        schema = schema.add(_LAYER, "long") if keys else schema
        df = self._scan(folders, schema)
        df = df if only is None else filter_by_keys(df, only)
        if not keys or len(folders) == 1:
            return df
        if order_by:
            return latest_per_key(df, keys, order_by)
        latest_layers_df = (
            self._scan(folders[1:], schema)
            .groupBy(*keys)
            .agg(F.max(_LAYER).alias("_newest"))
        )
        joined_df = lookup_dimension(df, latest_layers_df, *keys, match_null=True)
        return joined_df.where(f"_newest is null or _newest = {_LAYER}").drop("_newest")

    def read(self, table: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered to rows whose leading key is in the single-column DataFrame ``only``."""
        return self._live_rows(table, self.folders(table), only).drop(_LAYER)

    def folders(self, table: str) -> list[str]:
        """Return a table's data folders, oldest first, or an empty list if the table does not exist."""
        return list(self.tables[table]["folders"]) if table in self else []

    def appended_since(self, table: str, known_folders: Sequence[str]) -> DataFrame:
        """Return the rows appended since the table had ``known_folders``, plus any older rows compacted with them."""
        return self._scan(
            [folder for folder in self.folders(table) if folder not in known_folders],
            self._schema(table),
        )

    def row_counts(self) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of every table."""
        zero_counts_df = self.store.spark.range(0, 1, 1, 1).select(
            explode(lit(list(self.tables))), lit(0)
        )
        table_dfs = [
            self.read(table).selectExpr(f"'{table}'", "1") for table in self.tables
        ]
        union_df = reduce(DataFrame.union, table_dfs, zero_counts_df).toDF(
            "table_name", "rows"
        )
        return union_df.groupBy("table_name").agg(F.sum("rows").alias("row_count"))

    def _write(self, table: str, df: DataFrame) -> str:
        folder = f"tables/{_validate_name(table)}/{uuid4().hex}"
        df.write.parquet(self.store.locate(folder))
        return folder

    def _add(self, table: str, df: DataFrame) -> str:
        """Write ``df`` to a new folder of the table and apply tiered compaction.

        Every 16 additions are compacted into one folder, every 16 of those into one again, and so on.
        This keeps both the folder count and write amplification low as the table grows.
        """
        entry = self.tables[table]
        folder = self._write(table, df)
        entry["folders"].append(folder)
        tier_writes = entry["additions"] = entry.get("additions", 0) + 1
        while tier_writes % _FOLDERS_PER_FOLD == 0:
            to_compact = slice(-_FOLDERS_PER_FOLD, None)
            entry["folders"][to_compact] = [
                self._write(table, self._live_rows(table, entry["folders"][to_compact]))
            ]
            tier_writes //= _FOLDERS_PER_FOLD
        return folder

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        self.tables[table] = {
            "schema": df.schema.jsonValue(),
            "folders": [self._write(table, df)],
        }
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows and return them as stored. Schemas are merged, and missing columns read as null."""
        if table not in self:
            return self.replace(table, df)
        table_schema = self._schema(table)
        for column in df.schema:
            if column.name not in table_schema.names:
                table_schema.add(column)
            elif (
                column.dataType.simpleString()
                != table_schema[column.name].dataType.simpleString()
            ):
                raise TypeError(
                    f"{table}.{column.name} is {table_schema[column.name].dataType.simpleString()}"
                )
        self.tables[table]["schema"] = table_schema.jsonValue()
        return self._scan([self._add(table, df)], table_schema)

    def overlay(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> None:
        """Upsert rows using merge-on-read, without reading or rewriting the rows they supersede.

        With ``order_by``, readers get one row per key: the greatest in that ordering. Without it, there
        must be a single key column, and the new rows for a key replace all of its earlier rows.
        """
        if table not in self:
            self.replace(table, df)
        else:
            entry = self.tables[table]
            entry |= {"keys": list(keys), "order_by": list(order_by)}
            self._add(
                table,
                df.withColumn(_LAYER, lit(entry.get("additions", 0)).cast("long")),
            )

    def compact(self, table: str) -> None:
        """Rewrite a table into a single folder in this store, so that reads no longer need to merge overlays."""
        self.replace(table, self.read(table))

    def publish(self, **notes: Any) -> None:
        """Commit all changes atomically. Fails if another version was published in the meantime."""
        self.notes |= notes
        self.store.versions.add(
            self.number + 1, {"tables": self.tables, "notes": self.notes}
        )
        self.number += 1


class Store:
    """The published versions and labelled snapshots under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.uri
        self.versions = Journal(self.folder, "versions")

    def locate(self, folder: str) -> str:
        """Resolve a table folder to an absolute path. Folders a sandbox shares with its parent are already absolute."""
        return folder if ":" in folder else f"{self.root}/{folder}"

    def current(self) -> Version:
        """Return the latest version. Its reads are isolated from later commits."""
        version_number = self.versions.last_number()
        return Version(
            self,
            version_number,
            **(self.versions.read(version_number) if version_number else {}),
        )

    def read(self, table: str) -> DataFrame:
        return self.current().read(table)

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table, publish the change and return the stored rows."""
        version = self.current()
        stored_df = version.replace(table, df)
        version.publish()
        return stored_df

    def snapshot(self, label: str) -> None:
        """Label the current version as a rollback point. Labels must be unique."""
        version_number = self.versions.last_number()
        if not version_number:
            raise NotFound(f"{self.root} has nothing published")
        self.folder.create_json(
            f"snapshots/{_validate_name(label)}.json", {"version": version_number}
        )

    def restore(self, label: str) -> None:
        """Publish a snapshot's tables as the latest version. The snapshot is kept, and streams reprocess all input."""
        snapshot_path = f"snapshots/{_validate_name(label)}.json"
        if not self.folder.exists(snapshot_path):
            raise NotFound(f"{self.root} has no snapshot {label!r}")
        version_number = self.folder.read_json(snapshot_path)["version"]
        restored_version = Version(
            self, self.versions.last_number(), **self.versions.read(version_number)
        )
        restored_version.publish(**{RESTORED_AS_KEY: restored_version.number + 1})

    def sandbox(self, name: str) -> "Store":
        """Return the named sandbox, creating it as a shallow clone of the current version on first use."""
        root = f"{self.root}/sandboxes/{_validate_name(name)}"
        sandbox_store = Store(self.spark, root)
        return (
            sandbox_store
            if sandbox_store.versions.last_number()
            else self.copy_to(root)
        )

    def copy_to(self, root: str, own_files: bool = False) -> "Store":
        """Clone the current tables into an independent store.

        By default this is a shallow clone, which reads this store's immutable folders until it overwrites a table.
        With ``own_files`` it is a deep clone: Spark rewrites every table, so the clone can outlive this store.
        """
        source_version = self.current()
        for entry in source_version.tables.values():
            entry["folders"] = [self.locate(folder) for folder in entry["folders"]]
        initial_version = Version(
            Store(self.spark, root), 0, source_version.tables, source_version.notes
        )
        if own_files:
            run_concurrently(self.spark, initial_version.compact, source_version.tables)
        initial_version.publish()
        return initial_version.store

    def _folders_of(self, version_numbers: Iterable[int]) -> set[str]:
        entries = (
            entry
            for number in version_numbers
            for entry in self.versions.read(number)["tables"].values()
        )
        return {self.locate(folder) for entry in entries for folder in entry["folders"]}

    def unused_folders(self, keep_versions: int = 10) -> list[str]:
        """List previously published folders that no snapshot, sandbox or retained version references.

        The store never deletes them itself, because it cannot track active readers or external clones.
        """
        version_numbers = range(1, self.versions.last_number() + 1)
        snapshot_versions = [
            self.folder.read_json(f"snapshots/{file}")["version"]
            for file in self.folder.children("snapshots")
        ]
        referenced = self._folders_of(
            [*version_numbers[-max(keep_versions, 1) :], *snapshot_versions]
        )
        for name in self.folder.children("sandboxes"):
            referenced |= self.sandbox(name)._folders_of([1])
        return sorted(
            path
            for path in self._folders_of(version_numbers) - referenced
            if path.startswith(self.locate("tables/"))
        )
