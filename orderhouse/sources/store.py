"""Write-audit-publish: atomic commits for file-based tables.

Overwriting a Parquet folder deletes before it renames and covers only one table, so a failure can
lose a partition or leave new facts with stale dimensions. Instead, jobs write to a new folder with
Spark's own writer, validate the output, and then publish a small manifest that lists the current
folders::

    <store>/<table>/write_id=<id>/load_date=2026-04-02/part-00000.parquet
    <store>/_versions/00000007.json

Readers see only published folders, and nothing is ever deleted. Writers use optimistic concurrency
control: a job fails to publish if another has committed since its snapshot, and can be rerun safely.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline, lit, when
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from orderhouse.sources.filesystem import Folder

WRITE_ID = "write_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table. ``partition_by`` names a date column."""

    name: str
    schema: StructType
    partition_by: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TableFiles:
    """A set of a table's data folders, which may be published, unpublished or a mix."""

    store: Store
    table: Table
    folders: tuple[str, ...] = ()

    @property
    def location(self) -> str:
        return f"{self.store.root}/{self.table.name}"

    @property
    def dates(self) -> set[date | None]:
        """The partition values that have rows."""
        return set(self.folders_per_date())

    def folders_per_date(self) -> Counter[date | None]:
        """Count the folders (one per write) for each partition value."""
        return Counter(map(_parse_partition_date, self.folders))

    def only(self, dates: Iterable[date | None]) -> TableFiles:
        """Select the folders of the given partition values."""
        selected = set(dates)
        return replace(
            self,
            folders=tuple(
                f for f in self.folders if _parse_partition_date(f) in selected
            ),
        )

    def without(self, dates: Iterable[date | None]) -> TableFiles:
        """Exclude the folders of the given partition values."""
        return self.only(self.dates - set(dates))

    def changed_dates(self, previous: TableFiles) -> set[date | None]:
        """Return the partition dates added, replaced or removed since ``previous``."""
        return (self - previous).dates | (previous - self).dates

    def __add__(self, other: TableFiles) -> TableFiles:
        return replace(self, folders=self.folders + other.folders)

    def __sub__(self, other: TableFiles) -> TableFiles:
        return replace(
            self, folders=tuple(sorted(set(self.folders) - set(other.folders)))
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read these folders. Pass ``schema`` to include extra columns that were written."""
        spark, table = self.store.spark, self.table
        schema = schema or table.schema
        if not self.folders:
            return (
                spark.range(0)
                .select(inline(lit(None).cast(ArrayType(schema))))
                .limit(0)
            )
        return (
            spark.read.format(table.file_format)
            .schema(StructType([*schema, StructField(WRITE_ID, StringType())]))
            .options(basePath=self.location, **table.options)
            .load([f"{self.location}/{folder}" for folder in self.folders])
            .selectExpr(*(f"`{name}`" for name in schema.names))
        )


@dataclass(frozen=True)
class Snapshot:
    """One published version of a store. ``progress`` holds its incremental jobs' checkpoints."""

    store: Store
    version: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)

    def __getitem__(self, table: Table) -> TableFiles:
        """Return the table's folders in this version; empty if the table does not exist."""
        return self.tables.get(table.name, TableFiles(self.store, table))

    def publish(
        self, *updates: TableFiles, progress: Mapping[str, int] | None = None
    ) -> Snapshot:
        """Atomically commit the updated tables as the next version."""
        new_snapshot = Snapshot(
            self.store,
            self.version + 1,
            {**self.tables, **{files.table.name: files for files in updates}},
            {**self.progress, **(progress or {})},
        )
        self.store.record(new_snapshot)
        return new_snapshot


class Store:
    """A folder of tables that are versioned and published together."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_publish: Callable[[Snapshot], None] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self._on_publish = on_publish

    def create(self, *tables: Table) -> bool:
        """Publish any missing tables as empty tables, and return whether any were created."""
        snapshot = self.snapshot()
        missing = [
            snapshot[table] for table in tables if table.name not in snapshot.tables
        ]
        if missing:
            snapshot.publish(*missing)
        return bool(missing)

    def write(self, table: Table, df: DataFrame, clustered: bool = False) -> TableFiles:
        """Write ``df`` to a new folder that is invisible to readers until it is published.

        Partitioned tables are first rebalanced by date, which coalesces small partitions and
        splits skewed ones. Set ``clustered`` to skip this if ``df`` is already clustered by date.
        """
        write_id = uuid.uuid4().hex
        if table.partition_by and not clustered:
            df = df.hint("rebalance", table.partition_by)
        path = f"{self.root}/{table.name}/{WRITE_ID}={write_id}"
        df.write.save(
            path, table.file_format, partitionBy=table.partition_by, **table.options
        )
        return self._written(table, write_id)

    def write_apart(
        self, table: Table, df: DataFrame, condition: Column
    ) -> list[TableFiles]:
        """Write already clustered rows to two sets of folders in a single pass.

        Rows matching ``condition`` go to the second set, and all others to the first.
        """
        write_ids = [uuid.uuid4().hex, uuid.uuid4().hex]
        df = df.withColumn(
            WRITE_ID, when(condition, write_ids[1]).otherwise(write_ids[0])
        )
        writer = df.write.mode("append").partitionBy(WRITE_ID, table.partition_by)
        writer.save(f"{self.root}/{table.name}", table.file_format, **table.options)
        return [self._written(table, write_id) for write_id in write_ids]

    def write_as(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> TableFiles:
        """Call ``write`` for a table that takes its schema from ``df``."""
        return self.write(Table(name, df.schema, partition_by), df)

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df``, publish it and return the stored rows."""
        snapshot = self.snapshot()
        new_files = self.write_as(name, df, partition_by)
        snapshot.publish(new_files)
        return new_files.read()

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        tables = self.snapshot().tables
        if name not in tables:
            raise FileNotFoundError(
                f"No table {name} has been published in {self.root}"
            )
        return tables[name].read()

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load a published version, by default the latest. Version 0 is the empty store."""
        if version is None:
            version = int(
                (self._versions().last_name("*.json") or "0").removesuffix(".json")
            )
        if version == 0:
            return Snapshot(self)
        manifest = json.loads(self._versions().read_text(_version_file(version)))
        tables = {
            entry["name"]: self._files_from(**entry) for entry in manifest["tables"]
        }
        return Snapshot(self, version, tables, manifest["progress"])

    def record(self, snapshot: Snapshot) -> None:
        """Write a snapshot's manifest. Raise ``FileExistsError`` if another job committed first."""
        tables = [
            vars(files.table)
            | {"schema": files.table.schema.jsonValue(), "folders": files.folders}
            for files in snapshot.tables.values()
        ]
        manifest = json.dumps(
            {"tables": tables, "progress": snapshot.progress}, indent=1
        )
        self._versions().add_text(_version_file(snapshot.version), manifest)
        if self._on_publish:
            self._on_publish(snapshot)

    def all_folders(self, table: Table) -> TableFiles:
        """List every folder written for a table, whether published or not."""
        write_folders = Folder(self.spark, f"{self.root}/{table.name}").names()
        files = (
            self._written(table, name.removeprefix(f"{WRITE_ID}="))
            for name in write_folders
        )
        return sum(files, TableFiles(self, table))

    def _written(self, table: Table, write_id: str) -> TableFiles:
        name = f"{WRITE_ID}={write_id}"
        if not table.partition_by:
            return TableFiles(self, table, (name,))
        partitions = sorted(
            Folder(self.spark, f"{self.root}/{table.name}/{name}").names()
        )
        return TableFiles(
            self, table, tuple(f"{name}/{partition}" for partition in partitions)
        )

    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.root}/_versions")

    def _files_from(
        self, schema: dict, folders: list[str], **table_kwargs: Any
    ) -> TableFiles:
        table = Table(schema=StructType.fromJson(schema), **table_kwargs)
        return TableFiles(self, table, tuple(folders))


def _version_file(version: int) -> str:
    return f"{version:08d}.json"


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else date.fromisoformat(value)
