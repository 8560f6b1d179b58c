"""Register a store's tables in the Spark catalog for dashboards and other SQL clients.

Each table ``t`` is registered as an external table ``t_versions``, whose partitions point to the
published folders, and a view ``t`` that selects the current version. All views in a schema read
the version from the one-row view ``published``, so a single statement switches them atomically.
Catalyst folds the lookup into a literal and prunes the other partitions.

These operations are metadata-only: dropping an external table or partition does not delete files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderhouse.sources.store import WRITE_ID, Snapshot, TableFiles

_VERSION_COLUMN = "published_version"


def create_schema(spark: SparkSession, schema: str, layer_root: str) -> None:
    """Create a catalog schema if missing, located in an empty folder separate from the data."""
    location = _sql_literal(f"{layer_root}/_catalog")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")


def expose(schema: str, snapshot: Snapshot) -> None:
    """Register ``snapshot`` as the current version of a catalog schema. Idempotent."""
    spark = snapshot.store.spark
    root = snapshot.store.root

    def build_view_definition(version: int) -> str:
        return f"{schema}.published AS SELECT {version} AS version, {_sql_literal(root)} AS store"

    create_schema(spark, schema, root)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {build_view_definition(0)}")
    active = spark.table(f"{schema}.published").first()
    if active.store != root:
        raise ValueError(
            f"The schema {schema} shows {active.store}; choose another catalog prefix"
        )
    for files in snapshot.tables.values():
        versions_table = _create_table(spark, schema, files)
        _register_partitions(
            spark, versions_table, files, snapshot.version, active.version
        )
    spark.sql(f"ALTER VIEW {build_view_definition(snapshot.version)}")


def create_or_alter_view(spark: SparkSession, view: str, query: str) -> None:
    """Create a view, or alter it in place so that it stays available to readers."""
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{command} VIEW {view} AS {query}")


def _create_table(spark: SparkSession, schema: str, files: TableFiles) -> str:
    """Create the versions table and its view, unless both exist and the table schema matches."""
    table = files.table
    view = f"{schema}.{table.name}"
    versions_table = f"{schema}.{table.name}_versions"
    dtypes = [(column.name, column.dataType.simpleString()) for column in table.schema]
    dtypes += [(_VERSION_COLUMN, "int"), (WRITE_ID, "string")]
    if spark.catalog.tableExists(versions_table):
        if set(spark.table(versions_table).dtypes) == set(
            dtypes
        ) and spark.catalog.tableExists(view):
            return versions_table
        if spark.catalog.getTable(versions_table).tableType != "EXTERNAL":
            raise ValueError(f"{versions_table} is not a table of this lake")
        spark.sql(f"DROP VIEW IF EXISTS {view}")
        spark.sql(f"DROP TABLE {versions_table}")
    partition_cols = ", ".join(
        filter(None, (_VERSION_COLUMN, WRITE_ID, table.partition_by))
    )
    spark.sql(f"""
        CREATE TABLE {versions_table} ({", ".join(map(" ".join, dtypes))}) USING {table.file_format}
        PARTITIONED BY ({partition_cols}) LOCATION {_sql_literal(files.location)}""")
    spark.sql(f"""
        CREATE VIEW {view} AS SELECT {", ".join(table.schema.names)} FROM {versions_table}
        WHERE {_VERSION_COLUMN} = (SELECT version FROM {schema}.published)""")
    return versions_table


def _register_partitions(
    spark: SparkSession,
    versions_table: str,
    files: TableFiles,
    version: int,
    active_version: int,
) -> None:
    """Add the partitions of ``version`` and drop all others except those of ``active_version``."""
    expected = {
        f"{_VERSION_COLUMN}={version}/{folder}": folder for folder in files.folders
    }
    existing = {
        row.partition
        for row in spark.sql(f"SHOW PARTITIONS {versions_table}").collect()
    }
    in_use = {
        p
        for p in existing
        if active_version != version
        and p.startswith(f"{_VERSION_COLUMN}={active_version}/")
    }
    if stale := existing - in_use - expected.keys():
        spark.sql(
            f"ALTER TABLE {versions_table} DROP {', '.join(map(_partition_spec, stale))}"
        )
    if missing := expected.keys() - existing:
        locations = {
            path: _sql_literal(f"{files.location}/{expected[path]}") for path in missing
        }
        clauses = (
            f"{_partition_spec(path)} LOCATION {uri}" for path, uri in locations.items()
        )
        spark.sql(f"ALTER TABLE {versions_table} ADD {' '.join(clauses)}")


def _partition_spec(path: str) -> str:
    levels = (level.split("=") for level in path.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {_sql_literal(value)}' for name, value in levels)})"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
