"""Run each streaming query over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.sources.lake import Lake
from orderhouse.sources.tables import stream_table
from orderhouse.streaming import alerts, ingest, reports


def stream_files_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploads and their corrections into staging and return the final result per file."""
    lake = Lake.scratch(spark)
    uploads_stream = stream_table(spark, data_dir, "order_files")
    ingest.stream_files_to_staging(lake, uploads_stream).awaitTermination()
    return ingest.staged_files(lake)


def stream_stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage or quarantine incoming records and return both counts per source file."""
    lake = Lake.scratch(spark)
    raw_stream = stream_table(spark, data_dir, "raw_orders")
    ingest.stream_stage_orders(lake, raw_stream).awaitTermination()
    return ingest.intake_counts(lake)


def stream_delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the delivery SLA report, including late-arriving orders."""
    lake = Lake.scratch(spark)
    staging_stream = stream_table(spark, data_dir, "stg_orders")
    reports.stream_delivery_sla(lake, staging_stream).awaitTermination()
    return reports.delivery_sla(lake)


def stream_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders per city over one-hour windows that slide every 15 minutes."""
    lake = Lake.scratch(spark)
    staging_stream = stream_table(spark, data_dir, "stg_orders")
    reports.stream_demand_windows(lake, staging_stream).awaitTermination()
    return reports.demand_windows(lake)


def stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each order as updates arrive."""
    lake = Lake.scratch(spark)
    staging_stream = stream_table(spark, data_dir, "stg_orders")
    reports.stream_latest_orders(lake, staging_stream).awaitTermination()
    return reports.current_orders(lake)


def stream_wait_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track episodes of high rider waits per restaurant and flag sustained episodes."""
    lake = Lake.scratch(spark)
    staging_stream = stream_table(spark, data_dir, "stg_orders")
    alerts.stream_wait_alerts(lake, staging_stream).awaitTermination()
    return alerts.wait_episodes(lake)
