"""Demand, service, menu and customer analytics computed directly from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.operators import customers, demand, graphs, menu, service, sketches
from orderhouse.operators.warehouse import order_facts, restaurant_labels
from orderhouse.plans import reports
from orderhouse.sources.lake import Lake
from orderhouse.sources.tables import read_table


def demand_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by city, weekday and hour for staff planning."""
    return demand.demand_weekday_hour(_read_facts(spark, data_dir))


def demand_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day orders and revenue per restaurant."""
    return demand.demand_rolling_trend(_read_facts(spark, data_dir))


def demand_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up demand by subzone and city, with a grand total."""
    return demand.demand_area_rollup(_read_facts(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in each city's daily demand."""
    return demand.demand_anomalies(_read_facts(spark, data_dir))


def restaurant_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants by revenue within each city and month."""
    staging_df = _read_staging(spark, data_dir)
    return demand.restaurant_monthly_ranking(
        order_facts(staging_df), restaurant_labels(staging_df)
    )


def sla_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail percentiles of rider wait time per partner and hour."""
    return service.sla_wait_percentiles(_read_facts(spark, data_dir))


def sla_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants that breach the rider wait SLA on consecutive days."""
    return service.sla_breach_streaks(_read_facts(spark, data_dir))


def kitchen_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent orders in preparation per kitchen."""
    return service.kitchen_peak_load(_read_staging(spark, data_dir))


def ratings_by_rider_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings and complaints by rider wait time."""
    return service.ratings_by_rider_wait(_read_facts(spark, data_dir))


def ready_signal_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rider time lost to inaccurate order-ready marking per restaurant."""
    return service.ready_signal_cost(_read_facts(spark, data_dir))


def undelivered_order_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report losses from undelivered orders per restaurant."""
    return service.undelivered_order_losses(_read_facts(spark, data_dir))


def discount_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discounts by usage, reach, cost and basket size."""
    return menu.discount_performance(_read_facts(spark, data_dir))


def menu_item_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode item lists and aggregate demand by restaurant and menu item."""
    return menu.menu_item_demand(_read_facts(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find menu items that are frequently ordered together."""
    return menu.frequent_item_sets(_read_staging(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(_read_staging(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new customers."""
    return customers.customer_cohort_retention(_read_staging(spark, data_dir))


def restaurant_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure repeat customers and time to reorder per restaurant."""
    return customers.restaurant_repeat_customers(_read_staging(spark, data_dir))


def restaurant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group restaurant IDs that refer to the same outlet (entity resolution)."""
    return graphs.restaurant_identity_groups(_read_staging(spark, data_dir))


def restaurant_switch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants by customers' tendency to switch to them."""
    return graphs.restaurant_switch_rank(_read_staging(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 28-day active customers per city from persisted sketches."""
    return reports.track_active_customers(
        Lake.scratch(spark), _read_staging(spark, data_dir)
    )


def approx_sla_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of service times per city and month."""
    return sketches.approx_sla_percentiles(_read_facts(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants and customers with a disproportionate share of all orders."""
    return sketches.approx_heavy_hitters(_read_staging(spark, data_dir))


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stg_orders")


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_facts(_read_staging(spark, data_dir))
