"""Service-level metrics: rider wait times, kitchen load, ratings and undelivered orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    row_number,
    to_date,
    unix_date,
    when,
)

from orderhouse.functions.measures import mean, money_sum_or_zero, valid_rating
from orderhouse.functions.text import all_non_blank
from orderhouse.operators.demand import filter_timestamped_orders
from orderhouse.operators.marts import add_rate_pct, flag_delivery, rider_wait_metrics
from orderhouse.operators.skew import cumulative_value_counts


def sla_wait_percentiles(
    facts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of rider wait time per partner and hour of day."""
    group_keys = ["delivery_partner", "order_hour"]
    waits = facts.selectExpr(*group_keys, "rider_wait_time_minutes AS wait").filter(
        "wait IS NOT NULL"
    )
    percentile_exprs = (
        expr(
            f"max(if(100 * rows_below < {percent} * group_rows, wait, NULL)) AS p{percent}_wait"
        )
        for percent in percentiles
    )
    return (
        cumulative_value_counts(waits, group_keys, "wait")
        .groupBy(*group_keys)
        .agg(
            F.sum("rows_at").alias("measured_orders"),
            *percentile_exprs,
            F.max("wait").alias("max_wait"),
        )
    )


def sla_breach_streaks(facts: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive days on which a restaurant breached the rider wait SLA."""
    date_window = Window.partitionBy("restaurant_id").orderBy("order_date")
    return (
        rider_wait_metrics(
            filter_timestamped_orders(facts), "restaurant_id", "order_date"
        )
        .filter("high_rider_wait_orders > 0")
        .withColumn("streak", unix_date("order_date") - row_number().over(date_window))
        .groupBy("restaurant_id", "streak")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            count("*").cast("int").alias("streak_days"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("high_rider_wait_orders").alias("high_rider_wait_orders"),
        )
        .filter(col("streak_days") >= min_days)
        .drop("streak")
    )


def kitchen_peak_load(staging: DataFrame) -> DataFrame:
    """Compute the number of orders concurrently in preparation per restaurant and day.

    A sweep line (+1 when an order is placed, -1 when it is ready) avoids a self-join on
    overlapping orders. The running sum is partitioned by day to distribute a busy restaurant
    across tasks; the carryover from earlier days is added after the daily aggregation.
    """
    orders = (
        filter_timestamped_orders(staging)
        .filter(
            all_non_blank("restaurant_id", "order_id")
            & (col("kpt_duration_minutes") > 0)
        )
        .groupBy("restaurant_id", "order_id", "order_placed_at")
        .agg(F.max("kpt_duration_minutes").alias("minutes"))
    )
    ready_at = "order_placed_at + minutes * INTERVAL '60' SECOND"
    events_expr = f"stack(2, order_placed_at, 1, {ready_at}, -1) AS (moment, step)"
    group_keys = ["restaurant_id", "order_date"]
    intraday_window = Window.partitionBy(*group_keys).orderBy("moment")
    running_load = (
        orders.selectExpr("restaurant_id", events_expr)
        .groupBy("restaurant_id", "moment")
        .agg(F.sum("step").alias("change"), expr("count_if(step = 1) AS placed"))
        .withColumn("order_date", to_date("moment"))
        .withColumn("level", F.sum("change").over(intraday_window))
    )
    daily_load = running_load.groupBy(*group_keys).agg(
        F.sum("change").alias("change"),
        F.sum("placed").alias("placed_orders"),
        expr("sum(double(level) * placed) AS level_sum"),
        expr("min(if(placed > 0, struct(-level AS depth, moment), NULL)) AS peak"),
    )
    date_window = Window.partitionBy("restaurant_id").orderBy("order_date")
    return (
        daily_load.withColumn(
            "carried", F.sum("change").over(date_window) - col("change")
        )
        .filter("placed_orders > 0")
        .selectExpr(
            *group_keys,
            "placed_orders",
            "carried - peak.depth AS peak_load",
            "peak.moment AS peak_at",
            "(double(carried) * placed_orders + level_sum) / placed_orders AS avg_load",
        )
    )


def ratings_by_rider_wait(facts: DataFrame) -> DataFrame:
    """Aggregate ratings and complaints per partner for normal, high and unknown rider waits."""
    wait_band = (
        when(col("rider_wait_time_minutes").isNull(), "unknown")
        .when(col("high_wait"), "high")
        .otherwise("normal")
    )
    metrics = (
        flag_delivery(facts)
        .withColumn("rating", valid_rating())
        .groupBy("delivery_partner", wait_band.alias("wait_band"))
        .agg(
            count("*").alias("total_orders"),
            count("rating").alias("rated_orders"),
            mean("rating").alias("avg_rating"),
            count_if(all_non_blank("customer_complaint_tag")).alias("complaint_orders"),
        )
    )
    return add_rate_pct(
        metrics, "complaint_rate_pct", "complaint_orders", "total_orders"
    )


def ready_signal_cost(facts: DataFrame) -> DataFrame:
    """Compare rider wait times across ``order_ready_marked`` values for each restaurant.

    ``excess_wait_minutes`` is the total wait minus the total expected at the restaurant's mean
    for its other ready signals. It estimates the time that better signalling could save.
    """
    wait_column = "rider_wait_time_minutes"
    restaurant_window = Window.partitionBy("restaurant_id")
    baseline_wait = (
        "try_divide(double(all_minutes - minutes), all_orders - measured_orders)"
    )
    return (
        flag_delivery(facts.filter(f"{wait_column} IS NOT NULL"))
        .groupBy("restaurant_id", "order_ready_marked")
        .agg(
            count("*").alias("measured_orders"),
            count_if("high_wait").alias("high_rider_wait_orders"),
            F.sum(wait_column).alias("minutes"),
        )
        .withColumn("all_orders", F.sum("measured_orders").over(restaurant_window))
        .withColumn("all_minutes", F.sum("minutes").over(restaurant_window))
        .selectExpr(
            "* EXCEPT (minutes, all_orders, all_minutes)",
            "measured_orders / all_orders AS order_share",
            "double(minutes) / measured_orders AS avg_rider_wait_minutes",
            f"double(minutes) - measured_orders * {baseline_wait} AS excess_wait_minutes",
        )
    )


def undelivered_order_losses(facts: DataFrame) -> DataFrame:
    """Sum each restaurant's losses from undelivered orders and find the most common reason."""
    amount_columns = {
        "undelivered_value": "total_amount",
        "compensation": "restaurant_compensation_cancellation",
        "penalties": "restaurant_penalty_rejection",
    }
    per_reason = (
        flag_delivery(facts)
        .withColumn(
            "reason", expr("if(undelivered, cancellation_rejection_reason, NULL)")
        )
        .groupBy("restaurant_id", "reason")
        .agg(
            count("*").alias("orders"),
            count_if("undelivered").alias("lost"),
            *(
                expr(f"sum(if(undelivered, {source}, 0)) AS {name}")
                for name, source in amount_columns.items()
            ),
        )
    )
    return (
        per_reason.groupBy("restaurant_id")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("lost").alias("undelivered_orders"),
            *(money_sum_or_zero(name).alias(name) for name in amount_columns),
            expr(
                "min(if(reason IS NULL, NULL, struct(-lost AS rarity, reason))) AS top"
            ),
        )
        .filter("undelivered_orders > 0")
        .withColumn("top_reason", col("top.reason"))
        .withColumn("top_reason_orders", expr("coalesce(-top.rarity, 0)"))
        .drop("top")
    )
