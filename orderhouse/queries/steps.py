"""Individual load and warehouse build steps, for tracing a value through the layers."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderhouse.operators import (
    exports,
    keys,
    loads,
    marts,
    quality,
    staging,
    warehouse,
)
from orderhouse.plans import landing, layers, loading
from orderhouse.sources.lake import Lake
from orderhouse.sources.tables import read_table

FIXED_INSERT_TIME = datetime(2026, 5, 1, 6, tzinfo=UTC)


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw records as CSV and count the rows in each load date partition."""
    lake = Lake.scratch(spark)
    landing.land_raw(lake, read_table(spark, data_dir, "raw_orders"))
    return quality.load_summary(landing.read_landed_records(lake))


def map_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each upload's CSV field positions to staging columns."""
    return exports.source_column_positions(
        read_table(spark, data_dir, "order_files"), "upload_id"
    )


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file name that staging would record for each upload."""
    return exports.add_lineage(read_table(spark, data_dir, "order_files")).select(
        "upload_id", "load_date", "file_name", "source_file_name"
    )


def add_audit_time(
    spark: SparkSession, data_dir: str, at: datetime | None = FIXED_INSERT_TIME
) -> DataFrame:
    """Add the next layer's insert timestamp to staged rows; ``at=None`` uses the current time."""
    order_columns = ("order_id", "restaurant_id", "customer_id", "order_placed_at")
    staging_df = read_table(spark, data_dir, "stg_orders").selectExpr(
        *order_columns, "source_file_name", "load_date", "loaded_at AS staged_at"
    )
    return staging.add_audit_time(staging_df, "loaded_at", at)


def normalize_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert empty strings to nulls in the raw records' ``NOTE`` columns."""
    return staging.normalize_empty_text(read_table(spark, data_dir, "raw_orders"))


def replace_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging partition of every incoming load date and return totals per date.

    No load is rejected; unparseable values become nulls.
    """
    raw_df = read_table(spark, data_dir, "raw_orders")
    lake = Lake.scratch(spark)
    layers.import_staging(lake, read_table(spark, data_dir, "stg_orders"))
    load_dates = loads.distinct_dates(raw_df, "load_date")
    loading.replace_load_dates(lake, staging.stage_orders(raw_df), load_dates)
    return loads.staged_totals(lake.staged_orders(), "load_date")


def flag_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the eight data quality flags to each staged row."""
    return quality.flag_quality(_read_staging(spark, data_dir))


def rows_with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that have the restaurant and customer IDs required by the fact table."""
    return warehouse.rows_with_key(
        _read_staging(spark, data_dir), "restaurant_id", "customer_id"
    )


def add_date_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reporting date and hour for each staged order."""
    order_times_df = _read_staging(spark, data_dir).select(
        "order_id", "order_placed_at"
    )
    return warehouse.add_date_and_hour(order_times_df)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each distinct order ID, using the same logic as the dimensions."""
    ids_df = warehouse.rows_with_key(_read_staging(spark, data_dir), "order_id").select(
        "order_id"
    )
    return keys.assign_surrogate_keys(ids_df.distinct(), "surrogate_key", "order_id")


def lookup_restaurant_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that match the legacy restaurant dimension, with their surrogate key."""
    keys_df = warehouse.min_surrogate_keys(
        read_table(spark, data_dir, "wh_restaurants"), "restaurant_key"
    )
    return warehouse.lookup_restaurant_key(_read_staging(spark, data_dir), keys_df)


def lookup_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that match the legacy customer dimension, with their surrogate key."""
    keys_df = warehouse.min_surrogate_keys(
        read_table(spark, data_dir, "wh_customers"), "customer_key"
    )
    return warehouse.lookup_customer_key(_read_staging(spark, data_dir), keys_df)


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project staged orders onto the fact table schema, before surrogate keys are assigned."""
    return warehouse.project_fact(warehouse.order_facts(_read_staging(spark, data_dir)))


def attach_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join restaurant IDs and labels to the legacy facts."""
    restaurants_df = read_table(spark, data_dir, "wh_restaurants")
    return warehouse.join_restaurant_labels(
        _read_legacy_facts(spark, data_dir), restaurants_df
    )


def flag_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy facts with the delivery flags that the marts aggregate."""
    return marts.flag_delivery(_read_legacy_facts(spark, data_dir))


def partner_wait_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partner's high rider wait rate and underlying counts from the legacy facts."""
    return marts.rider_wait_metrics(
        _read_legacy_facts(spark, data_dir), "delivery_partner"
    )


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stg_orders").drop("loaded_at")


def _read_legacy_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wh_orders").drop("loaded_at")
