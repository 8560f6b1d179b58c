"""Jobs that each write one report. A rerun replaces the report atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderhouse.operators import quality, sketches, versions, warehouse
from orderhouse.sources.lake import Lake
from orderhouse.sources.store import Table


def run_quality_checks(lake: Lake, staging: DataFrame) -> DataFrame:
    """Run the six data quality checks on staging and save the findings as one table."""
    return lake.report("quality").save("findings", quality.quality_report(staging))


def store_latest_orders(lake: Lake, staging: DataFrame) -> DataFrame:
    """Save the latest version of every order."""
    return lake.report("latest_orders").save("orders", versions.latest_orders(staging))


def export_order_details(
    lake: Lake, facts: DataFrame, restaurants: DataFrame, customers: DataFrame
) -> DataFrame:
    """Save the drill-down extract for dashboards, partitioned by order date."""
    details = warehouse.order_details(facts, restaurants, customers)
    return lake.report("order_details").save(
        "orders", details, partition_by="order_date"
    )


def track_active_customers(lake: Lake, staging: DataFrame) -> DataFrame:
    """Merge staged rows into the stored sketches, and estimate active customers from those alone.

    Only new loads need to be passed, and reprocessing a load is idempotent.
    """
    store = lake.report("active_customers")
    snapshot = store.snapshot()
    customer_sketches = sketches.customer_sketches(staging)
    table = Table("summaries", customer_sketches.schema)
    if snapshot[table].folders:
        customer_sketches = sketches.merge_customer_sketches(
            snapshot[table].read().unionByName(customer_sketches)
        )
    sketch_files = store.write(table, customer_sketches)
    snapshot.publish(sketch_files)
    return sketches.active_customers(sketch_files.read())
