"""Data quality checks on staging, including the impact of duplicate orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.operators import quality, versions
from orderhouse.operators.warehouse import order_facts
from orderhouse.plans import reports
from orderhouse.sources.lake import Lake
from orderhouse.sources.tables import read_table


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six staging checks as one job and return the stored report."""
    staging_df = read_table(spark, data_dir, "stg_orders")
    return reports.run_quality_checks(Lake.scratch(spark), staging_df)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per source file."""
    return quality.load_summary(read_table(spark, data_dir, "stg_orders"))


def dq_rows_by_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per load date, newest first."""
    return quality.dq_rows_by_load_date(read_table(spark, data_dir, "stg_orders"))


def dq_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs in staging."""
    return quality.dq_duplicate_orders(read_table(spark, data_dir, "stg_orders"))


def dq_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a missing ID or order timestamp."""
    return quality.dq_missing_fields(read_table(spark, data_dir, "stg_orders"))


def dq_numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative amounts and distances, and ratings outside 0 to 5."""
    return quality.dq_numeric_ranges(read_table(spark, data_dir, "stg_orders"))


def dq_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per order status, sorted by descending count."""
    return quality.dq_status_distribution(read_table(spark, data_dir, "stg_orders"))


def dq_partner_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per delivery partner, sorted by descending count."""
    return quality.dq_partner_distribution(read_table(spark, data_dir, "stg_orders"))


def dq_flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that fail the missing-field or range checks."""
    return quality.dq_flagged_rows(read_table(spark, data_dir, "stg_orders"))


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and length for each source column."""
    return quality.dq_column_profile(read_table(spark, data_dir, "stg_orders"))


def dq_bill_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows whose total does not reconcile with their bill components."""
    return quality.dq_bill_mismatches(read_table(spark, data_dir, "stg_orders"))


def dq_load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed daily loads and the ingestion lag of each load's orders."""
    return quality.dq_load_calendar(read_table(spark, data_dir, "stg_orders"))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw, staging and warehouse layers by load date."""
    table_names = ("raw_orders", "stg_orders", "wh_orders")
    return quality.reconcile_layers(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest version of each order."""
    staging_df = read_table(spark, data_dir, "stg_orders")
    return reports.store_latest_orders(Lake.scratch(spark), staging_df)


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loads that changed an order's status, total or rating."""
    return versions.order_corrections(read_table(spark, data_dir, "stg_orders"))


def double_counted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate orders inflate daily order counts and revenue."""
    return versions.double_counted_revenue(
        order_facts(read_table(spark, data_dir, "stg_orders"))
    )
