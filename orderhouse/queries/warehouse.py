"""Build, update and audit the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderhouse.operators import constraints, warehouse
from orderhouse.plans import layers, reports
from orderhouse.plans import warehouse as jobs
from orderhouse.session import materialize, run_concurrently
from orderhouse.sources.lake import Lake
from orderhouse.sources.tables import read_table


def dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the restaurant dimension from staging."""
    return warehouse.dim_restaurant(read_table(spark, data_dir, "stg_orders"))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from staging."""
    return warehouse.dim_customer(read_table(spark, data_dir, "stg_orders"))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both dimensions, then build the order fact table using their surrogate keys."""
    staging_df = read_table(spark, data_dir, "stg_orders")
    restaurants_df, customers_df = run_concurrently(
        spark,
        lambda: materialize(warehouse.dim_restaurant(staging_df)),
        lambda: materialize(warehouse.dim_customer(staging_df)),
    )
    return warehouse.fact_orders(staging_df, restaurants_df, customers_df).drop(
        "loaded_at"
    )


def restaurant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's name and location history with validity periods (SCD Type 2)."""
    return warehouse.restaurant_history(read_table(spark, data_dir, "stg_orders"))


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to rebuild the legacy warehouse from staging and return the active version's totals."""
    lake = Lake.scratch(spark)
    layers.import_warehouse(lake, *_read_legacy_warehouse(spark, data_dir))
    violations = jobs.rebuild_warehouse(lake, read_table(spark, data_dir, "stg_orders"))
    totals_df = warehouse.restaurant_totals(lake.facts(), lake.restaurants())
    return totals_df.withColumn("rebuilt", lit(not violations))


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce constraints on the legacy warehouse and report whether each fact was retained."""
    lake = Lake.scratch(spark)
    layers.import_warehouse(lake, *_read_legacy_warehouse(spark, data_dir))
    fact_columns = (
        "order_key",
        "order_id",
        "restaurant_key",
        "customer_key",
        "total_amount",
        "load_date",
    )
    return jobs.repair_warehouse(lake).select(
        *fact_columns, "copies", "status", "reasons"
    )


def upsert_dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged restaurants into the legacy dimension, preserving existing surrogate keys."""
    lake = Lake.scratch(spark)
    layers.import_warehouse(
        lake, restaurants=read_table(spark, data_dir, "wh_restaurants")
    )
    return jobs.upsert_dim_restaurant(lake, read_table(spark, data_dir, "stg_orders"))


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers into the legacy customer dimension."""
    lake = Lake.scratch(spark)
    layers.import_warehouse(lake, customers=read_table(spark, data_dir, "wh_customers"))
    return jobs.upsert_dim_customer(lake, read_table(spark, data_dir, "stg_orders"))


def merge_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into the legacy warehouse by load date and return the resulting facts."""
    lake = Lake.scratch(spark)
    layers.import_warehouse(lake, *_read_legacy_warehouse(spark, data_dir))
    facts_df = jobs.merge_fact_orders(lake, read_table(spark, data_dir, "stg_orders"))
    return warehouse.join_natural_keys(
        facts_df, lake.restaurants(), lake.customers()
    ).select(
        "order_key",
        "old_key",
        "order_id",
        "restaurant_id",
        "customer_id",
        "order_placed_at",
        "total_amount",
        "load_date",
    )


def order_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the legacy facts with their dimension attributes, partitioned by order date."""
    restaurants_df, customers_df, facts_df = _read_legacy_warehouse(spark, data_dir)
    return reports.export_order_details(
        Lake.scratch(spark), facts_df, restaurants_df, customers_df
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List legacy facts whose restaurant or customer key has no matching dimension row."""
    restaurants_df, customers_df, facts_df = _read_legacy_warehouse(spark, data_dir)
    return constraints.find_orphan_facts(facts_df, restaurants_df, customers_df)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legacy warehouse rows that violate a uniqueness or required-column constraint."""
    restaurants_df, customers_df, facts_df = _read_legacy_warehouse(spark, data_dir)
    return constraints.count_key_violations(
        {
            "wh_restaurants": (restaurants_df, constraints.RESTAURANT_CONSTRAINTS),
            "wh_customers": (customers_df, constraints.CUSTOMER_CONSTRAINTS),
            "wh_orders": (facts_df, constraints.FACT_CONSTRAINTS),
        }
    )


def _read_legacy_warehouse(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("wh_restaurants", "wh_customers", "wh_orders")
    return [read_table(spark, data_dir, name) for name in table_names]
