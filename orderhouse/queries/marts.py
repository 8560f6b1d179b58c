"""Data marts, KPIs and the jobs that publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.operators import marts
from orderhouse.operators.warehouse import order_facts, restaurant_labels
from orderhouse.plans import daily, layers, loading
from orderhouse.plans import marts as jobs
from orderhouse.plans.warehouse import rebuild_warehouse
from orderhouse.sources.lake import Lake
from orderhouse.sources.tables import read_table


def mart_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, revenue, service times and outcomes per day."""
    return marts.mart_daily_orders(_read_facts(spark, data_dir))


def mart_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand and service times by hour of day."""
    return marts.mart_hourly_demand(_read_facts(spark, data_dir))


def mart_restaurant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report performance metrics per restaurant."""
    staging_df = read_table(spark, data_dir, "stg_orders")
    return marts.mart_restaurant_performance(
        order_facts(staging_df), restaurant_labels(staging_df), key="restaurant_id"
    )


def mart_delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service times and high rider waits per date, hour and partner."""
    return marts.mart_delivery_sla(_read_facts(spark, data_dir))


def kpi_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total orders, revenue and average order value."""
    return marts.kpi_demand(_read_facts(spark, data_dir))


def kpi_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day with the most orders."""
    return marts.kpi_peak_hour(mart_hourly_demand(spark, data_dir))


def kpi_rider_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rider wait time and the rate of high waits."""
    return marts.kpi_rider_wait(_read_facts(spark, data_dir))


def kpi_top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten restaurants by revenue."""
    return marts.kpi_top_restaurants(mart_restaurant_performance(spark, data_dir))


def kpi_branch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count branches per restaurant name."""
    return marts.kpi_branch_count(
        restaurant_labels(read_table(spark, data_dir, "stg_orders"))
    )


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and reconcile the four mart views over the rebuilt warehouse, or the legacy one."""
    lake = Lake.scratch(spark, in_catalog=True)
    legacy_tables = ("wh_restaurants", "wh_customers", "wh_orders")
    layers.import_warehouse(
        lake, *(read_table(spark, data_dir, name) for name in legacy_tables)
    )
    rebuild_warehouse(lake, read_table(spark, data_dir, "stg_orders"))
    jobs.publish_marts(lake)
    return jobs.mart_totals(lake)


def refresh_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report, load new and corrected dates, then refresh it incrementally."""
    lake = Lake.scratch(spark)
    layers.import_staging(lake, read_table(spark, data_dir, "stg_orders"))
    jobs.refresh_daily_orders(lake)
    loading.load_records(lake, read_table(spark, data_dir, "raw_orders"))
    return jobs.refresh_daily_orders(lake)


def files_to_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on the uploads and return the daily mart's demand metrics."""
    lake = Lake.scratch(spark, in_catalog=True)
    run = daily.run_daily(
        spark, f"{data_dir}/order_files.parquet", lake.root, lake.catalog_prefix
    )
    return run.daily_orders.drop(
        "avg_distance_km", "avg_kpt_minutes", "avg_rider_wait_minutes"
    )


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_facts(read_table(spark, data_dir, "stg_orders"))
