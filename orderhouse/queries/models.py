"""Train each model on staging data and evaluate it on orders from the cutoff date onward."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderhouse.models import forecast, orders, recommend, retention, segments, themes
from orderhouse.operators.warehouse import order_facts
from orderhouse.sources.lake import Lake
from orderhouse.sources.tables import read_table

CUTOFF_DATE = date(2026, 3, 1)


def forecast_hourly_demand(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Forecast each city's hourly orders two weeks ahead."""
    staging_df = read_table(spark, data_dir, "stg_orders")
    return forecast.forecast_hourly_demand(Lake.scratch(spark), staging_df, cutoff)


def predict_prep_time(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict each order's preparation time from features available when it is placed."""
    staging_df = read_table(spark, data_dir, "stg_orders")
    return orders.predict_prep_time(Lake.scratch(spark), staging_df, cutoff)


def predict_high_rider_wait(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict the probability that each order's rider wait exceeds ten minutes."""
    staging_df = read_table(spark, data_dir, "stg_orders")
    return orders.predict_high_rider_wait(Lake.scratch(spark), staging_df, cutoff)


def predict_customer_return(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict which customers will order again within four weeks."""
    staging_df = read_table(spark, data_dir, "stg_orders")
    return retention.predict_customer_return(Lake.scratch(spark), staging_df, cutoff)


def recommend_restaurants(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Recommend five restaurants per customer, excluding those they have ordered from."""
    staging_df = read_table(spark, data_dir, "stg_orders")
    return recommend.recommend_restaurants(Lake.scratch(spark), staging_df, cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by frequency, basket value and recency."""
    staging_df = read_table(spark, data_dir, "stg_orders")
    return segments.segment_customers(Lake.scratch(spark), staging_df)


def review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring review themes and measure their impact on restaurant ratings."""
    return themes.review_themes(order_facts(read_table(spark, data_dir, "stg_orders")))


def app_review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from free-text in-app reviews and measure their impact on ratings."""
    return themes.review_themes(read_table(spark, data_dir, "order_reviews"))
