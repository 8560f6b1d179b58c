"""Create the lake's layers, migrate the staging schema, and import existing tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from orderhouse.operators.skew import cluster_by_date
from orderhouse.operators.staging import widen_staging_columns
from orderhouse.session import run_concurrently
from orderhouse.sources import catalog
from orderhouse.sources.lake import CUSTOMERS, FACTS, RESTAURANTS, STAGED_ORDERS, Lake
from orderhouse.sources.store import Snapshot, Store, Table, TableFiles

LAYER_TABLES = {
    "staging": (STAGED_ORDERS,),
    "warehouse": (RESTAURANTS, CUSTOMERS, FACTS),
}


def create_layers(lake: Lake) -> None:
    """Create any missing layers and tables, preserving existing data.

    If the lake is registered in the catalog, also sync the catalog with the files.
    """
    for layer, store in (("staging", lake.staging), ("warehouse", lake.warehouse)):
        created = store.create(*LAYER_TABLES[layer])
        if lake.in_catalog and not created:
            catalog.expose(lake.catalog_schema(layer), store.snapshot())
    if lake.in_catalog:
        catalog.create_schema(
            lake.spark, lake.catalog_schema("mart"), f"{lake.root}/mart"
        )


def describe_layers(lake: Lake) -> DataFrame:
    """List the columns and data types of the four catalog tables, with each table's row count."""
    descriptions = []
    for layer, tables in LAYER_TABLES.items():
        for table in tables:
            df = lake.spark.table(f"{lake.catalog_schema(layer)}.{table.name}")
            column_types = ", ".join(
                f"'{name}', '{data_type}'" for name, data_type in df.dtypes
            )
            descriptions.append(
                df.agg(count("*").alias("table_rows")).selectExpr(
                    f"'{layer}' AS layer",
                    f"'{table.name}' AS table_name",
                    f"explode(map({column_types})) AS (column_name, data_type)",
                    "table_rows",
                )
            )
    return reduce(DataFrame.unionByName, descriptions)


def migrate_staging(lake: Lake) -> Snapshot:
    """Widen the columns of a staging table on the legacy schema, and return the current snapshot.

    The table is rewritten to new files. The old version stays current until the rewrite completes.
    """
    snapshot = lake.staging.snapshot()
    staged_files = snapshot[STAGED_ORDERS]
    if staged_files.table.schema == STAGED_ORDERS.schema:
        return snapshot
    existing = staged_files.read()
    widened = widen_staging_columns(existing)
    if widened.dtypes == existing.dtypes:
        return snapshot
    table = replace(STAGED_ORDERS, schema=widened.schema)
    return snapshot.publish(lake.staging.write(table, widened, clustered=True))


def import_staging(lake: Lake, staging: DataFrame) -> None:
    """Import an existing staging table into the lake, preserving its schema."""
    snapshot = lake.staging.snapshot()
    snapshot.publish(
        _write_table(
            lake.staging, replace(STAGED_ORDERS, schema=staging.schema), staging
        )
    )


def import_warehouse(
    lake: Lake,
    restaurants: DataFrame | None = None,
    customers: DataFrame | None = None,
    facts: DataFrame | None = None,
) -> None:
    """Import existing warehouse tables into the lake unchanged, preserving their keys."""
    snapshot = lake.warehouse.snapshot()
    inputs = ((RESTAURANTS, restaurants), (CUSTOMERS, customers), (FACTS, facts))
    writes = [
        partial(_write_table, lake.warehouse, table, df)
        for table, df in inputs
        if df is not None
    ]
    snapshot.publish(*run_concurrently(lake.spark, *writes))


def _write_table(store: Store, table: Table, rows: DataFrame) -> TableFiles:
    return store.write(
        table, cluster_by_date(rows) if table.partition_by else rows, clustered=True
    )
