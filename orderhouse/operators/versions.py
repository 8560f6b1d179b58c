"""Order versioning: deduplicate resent orders, track corrections and measure double counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, struct, when

from orderhouse.functions.measures import money_sum_or_zero
from orderhouse.functions.text import all_non_blank, is_blank
from orderhouse.schema import MONEY_SUM

# Sort keys that determine an order's latest version, in priority order. Nulls sort lowest.
VERSION_ORDER = (
    "load_date",
    "loaded_at",
    "total",
    "order_status",
    "rating",
    "order_placed_at",
    "restaurant_id",
    "customer_id",
)
CURRENT_ORDER_COLUMNS = (
    "order_id",
    "load_date",
    "restaurant_id",
    "customer_id",
    "order_placed_at",
    "order_status",
    "total",
    "rating",
)


def get_latest_versions(versions: DataFrame, *measures: Column) -> DataFrame:
    """Return the latest row per non-blank order id, with ``measures`` aggregated over its rows.

    Uses an aggregate rather than a window so that duplicates are reduced before the shuffle.
    """
    latest = F.max(struct(*VERSION_ORDER)).alias("newest")
    per_order = (
        versions.filter(all_non_blank("order_id"))
        .groupBy("order_id")
        .agg(latest, *measures)
    )
    return per_order.select("*", "newest.*").drop("newest")


def latest_orders(staging: DataFrame) -> DataFrame:
    """Return the latest version of each order, with its staged row count and first load date."""
    latest_versions = get_latest_versions(
        staging,
        count("*").alias("staged_rows"),
        F.min("load_date").alias("first_load_date"),
    )
    return latest_versions.select(
        *CURRENT_ORDER_COLUMNS, "staged_rows", "first_load_date"
    )


def order_corrections(staging: DataFrame) -> DataFrame:
    """Return one row per order and load in which the status, total or rating changed."""
    state = struct(
        F.max("order_status").alias("status"),
        F.max("total").alias("total"),
        F.max("rating").alias("rating"),
    )
    load_window = Window.partitionBy("order_id").orderBy("load_date")
    change_exprs = (
        f"{version}.{name} AS {version}_{name}"
        for name in ("status", "total", "rating")
        for version in ("old", "new")
    )
    return (
        staging.filter(all_non_blank("order_id"))
        .groupBy("order_id", "load_date")
        .agg(state.alias("new"))
        .withColumn("previous_load_date", lag("load_date").over(load_window))
        .withColumn("old", lag("new").over(load_window))
        .filter("old <> new")
        .selectExpr("order_id", "load_date", "previous_load_date", *change_exprs)
    )


def double_counted_revenue(facts: DataFrame) -> DataFrame:
    """Compare reported and deduplicated order counts and revenue per order date.

    Facts without an order id cannot be deduplicated, so all of them are counted.
    """
    is_missing_id = is_blank("order_id")
    reported = facts.groupBy("order_date").agg(
        count("*").alias("reported_orders"),
        F.sum("total_amount").alias("reported_revenue"),
        count_if(is_missing_id).alias("net_orders"),
        F.sum(when(is_missing_id, col("total_amount"))).alias("net_revenue"),
    )
    version = struct("load_date", "loaded_at", "total_amount", "order_date")
    deduped = (
        facts.filter(all_non_blank("order_id"))
        .groupBy("order_id")
        .agg(F.max(version).alias("kept"))
        .selectExpr(
            "kept.order_date", "1L AS net_orders", "kept.total_amount AS net_revenue"
        )
    )
    return (
        reported.unionByName(deduped, allowMissingColumns=True)
        .groupBy("order_date")
        .agg(
            F.sum("reported_orders").alias("reported_orders"),
            money_sum_or_zero("reported_revenue").alias("reported_revenue"),
            F.sum("net_orders").alias("net_orders"),
            money_sum_or_zero("net_revenue").alias("net_revenue"),
        )
        .withColumn(
            "excess_revenue", expr("reported_revenue - net_revenue").cast(MONEY_SUM)
        )
    )
