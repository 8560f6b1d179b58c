"""Order demand by time and location. Every function takes ``warehouse.order_facts``.

Facts are pre-aggregated, so window functions run over days or hours, not individual orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    trunc,
    unix_date,
    weekday,
    when,
)

from orderhouse.functions.clock import iso_weekday
from orderhouse.functions.measures import money_sum, money_sum_or_zero
from orderhouse.functions.text import all_non_blank
from orderhouse.operators.skew import join_aggregate, cumulative_value_counts
from orderhouse.schema import MONEY_SUM
from orderhouse.session import materialize


def filter_timestamped_orders(df: DataFrame) -> DataFrame:
    """Return rows with a non-null order timestamp."""
    return df.filter("order_placed_at IS NOT NULL")


def demand_weekday_hour(facts: DataFrame) -> DataFrame:
    """Aggregate orders by city, weekday and hour, adding city share and one peak flag per city."""
    city_window = Window.partitionBy("city")
    peak_window = city_window.orderBy(desc("total_orders"), "weekday", "order_hour")
    return (
        filter_timestamped_orders(facts)
        .groupBy("city", iso_weekday("order_date").alias("weekday"), "order_hour")
        .agg(
            count("*").alias("total_orders"),
            money_sum("total_amount").alias("total_revenue"),
        )
        .withColumn(
            "city_share", col("total_orders") / F.sum("total_orders").over(city_window)
        )
        .withColumn("is_peak", row_number().over(peak_window) == 1)
    )


def demand_rolling_trend(facts: DataFrame) -> DataFrame:
    """Compute rolling 7-day orders, revenue and week-over-week order growth per restaurant."""
    day_window = Window.partitionBy("restaurant_id").orderBy("day")
    current_week = day_window.rangeBetween(-6, 0)
    prior_week = day_window.rangeBetween(-13, -7)
    return (
        filter_timestamped_orders(facts)
        .groupBy("restaurant_id", "order_date")
        .agg(
            count("*").alias("total_orders"),
            money_sum_or_zero("total_amount").alias("revenue"),
        )
        .withColumn("day", unix_date("order_date"))
        .select(
            "restaurant_id",
            "order_date",
            "total_orders",
            F.sum("total_orders").over(current_week).alias("orders_7d"),
            F.sum("revenue").over(current_week).cast(MONEY_SUM).alias("revenue_7d"),
            coalesce(F.sum("total_orders").over(prior_week), lit(0)).alias(
                "orders_prior_7d"
            ),
        )
        .withColumn(
            "growth", expr("try_divide(orders_7d - orders_prior_7d, orders_prior_7d)")
        )
    )


def demand_area_rollup(facts: DataFrame) -> DataFrame:
    """Roll up orders, revenue and exact restaurant and customer counts by subzone, city and overall.

    Facts are pre-aggregated to one row per subzone and restaurant or customer. Only those rows are
    expanded to the three levels, and a single aggregation deduplicates both ID columns.
    """
    area_cols = ["city", "subzone"]
    entity_totals = facts.groupingSets(
        [[*area_cols, "restaurant_id"], [*area_cols, "customer_id"]],
        *area_cols,
        "restaurant_id",
        "customer_id",
    ).agg(count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    levels_sql = """stack(3, 'subzone', city, subzone, 'city', city, NULL, 'all', NULL, NULL)
        AS (area_level, city, subzone)"""
    is_restaurant_row = col("restaurant_id").isNotNull()
    return (
        entity_totals.selectExpr(
            levels_sql, "restaurant_id", "customer_id", "orders", "revenue"
        )
        .groupBy("area_level", *area_cols, "restaurant_id", "customer_id")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
        .groupBy("area_level", *area_cols)
        .agg(
            F.sum(when(is_restaurant_row, col("orders"))).alias("total_orders"),
            money_sum(when(is_restaurant_row, col("revenue"))).alias("total_revenue"),
            count("restaurant_id").alias("restaurants"),
            count("customer_id").alias("customers"),
        )
    )


def demand_anomalies(
    facts: DataFrame,
    lookback_weeks: int = 4,
    min_expected: float = 5,
    z_threshold: float = 3,
) -> DataFrame:
    """Detect anomalies in each city's daily order count, including days with no orders.

    The expected count is the same-weekday mean over the previous ``lookback_weeks``. Counts are
    assumed to be Poisson distributed, so a day is a surge or a drop when it differs from the
    expected count by more than ``z_threshold * sqrt(expected)``.
    """
    daily = materialize(
        filter_timestamped_orders(facts)
        .filter(all_non_blank("city"))
        .groupBy("city", "order_date")
        .count()
    )
    all_dates = daily.selectExpr("sequence(min(order_date), max(order_date))").scalar()
    date_spine = daily.select("city").distinct().withColumn("dates", all_dates)
    date_spine = date_spine.select("city", explode("dates").alias("order_date"))

    weekday_window = Window.partitionBy("city", weekday("order_date")).orderBy(
        "order_date"
    )
    lookback_window = weekday_window.rowsBetween(-lookback_weeks, -1)
    expected = col("expected_orders")
    residual = col("total_orders") - expected
    anomaly_label = (
        when(
            (expected < min_expected)
            | (residual * residual <= z_threshold**2 * expected),
            "normal",
        )
        .when(residual > 0, "surge")
        .otherwise("drop")
    )
    return (
        date_spine.join(daily, ["city", "order_date"], "left")
        .withColumn("total_orders", coalesce("count", lit(0)))
        .withColumn("expected_orders", avg("total_orders").over(lookback_window))
        .withColumn("week", row_number().over(weekday_window))
        .filter(col("week") > lookback_weeks)
        .select(
            "city",
            "order_date",
            "total_orders",
            "expected_orders",
            anomaly_label.alias("verdict"),
        )
    )


def restaurant_monthly_ranking(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute each restaurant's monthly revenue rank and order share within its city.

    Restaurants can be heavily skewed by city, so ranks come from ``cumulative_value_counts``.
    """
    market_keys = ["city", "order_month"]
    monthly = materialize(
        filter_timestamped_orders(facts)
        .groupBy("restaurant_id", trunc("order_date", "month").alias("order_month"))
        .agg(
            count("*").alias("total_orders"),
            money_sum_or_zero("total_amount").alias("total_revenue"),
        )
        .join(restaurants.select("restaurant_id", "city"), "restaurant_id")
    )
    market_totals = monthly.groupBy(*market_keys).agg(
        F.sum("total_orders").alias("market_orders")
    )
    ranks = join_aggregate(
        cumulative_value_counts(monthly, market_keys, "total_revenue"),
        market_totals,
        market_keys,
    )

    month_window = Window.partitionBy("restaurant_id").orderBy("order_month")
    is_consecutive_month = lag("order_month").over(month_window) == add_months(
        "order_month", -1
    )
    return (
        join_aggregate(monthly, ranks, [*market_keys, "total_revenue"])
        .selectExpr(
            "restaurant_id",
            "order_month",
            "city",
            "total_orders",
            "total_revenue",
            "int(1 + group_rows - rows_below - rows_at) AS city_rank",
            "total_orders / market_orders AS order_share",
        )
        .withColumn(
            "previous_rank",
            when(is_consecutive_month, lag("city_rank").over(month_window)),
        )
    )
