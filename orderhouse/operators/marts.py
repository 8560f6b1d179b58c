"""The four reporting marts and their KPIs.

Each mart is defined once, as a SQL template over ``{facts}`` and ``{restaurants}``. The functions
here run the templates on DataFrames, and ``plans.marts`` publishes them as catalog views. Marts
apply no filters: revenue includes undelivered orders, and a null date or hour forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    row_number,
)

from orderhouse.functions.measures import (
    DELIVERED,
    HIGH_WAIT_MINUTES,
    mean,
    mean_sql,
    rate_pct_sql,
)
from orderhouse.schema import RESTAURANT_LABELS

_TOTAL_ORDERS = "count(*) AS total_orders"
_TOTAL_REVENUE = "sum(total_amount) AS total_revenue"
_AVG_ORDER_VALUE = f"{mean_sql('total_amount')} AS avg_order_value"
_AVG_DISTANCE = f"{mean_sql('distance_km')} AS avg_distance_km"
_AVG_RATING = f"{mean_sql('rating')} AS avg_rating"
_AVG_PREP_TIME = f"{mean_sql('kpt_duration_minutes')} AS avg_kpt_minutes"
_AVG_RIDER_WAIT = f"{mean_sql('rider_wait_time_minutes')} AS avg_rider_wait_minutes"

_IS_DELIVERED = f"order_status = '{DELIVERED}'"
_IS_UNDELIVERED = f"order_status <> '{DELIVERED}'"
_IS_HIGH_WAIT = "rider_wait_time_minutes > {wait_threshold}"

MART_SQL = {
    "mart_daily_orders": f"""
        SELECT order_date, {_TOTAL_ORDERS}, {_TOTAL_REVENUE}, {_AVG_ORDER_VALUE},
               {_AVG_DISTANCE}, {_AVG_PREP_TIME}, {_AVG_RIDER_WAIT},
               count_if({_IS_DELIVERED}) AS delivered_orders,
               count_if({_IS_UNDELIVERED}) AS non_delivered_orders
        FROM {{facts}} GROUP BY ALL""",
    "mart_hourly_demand": f"""
        SELECT order_hour, {_TOTAL_ORDERS}, {_TOTAL_REVENUE}, {_AVG_ORDER_VALUE}, {_AVG_PREP_TIME}, {_AVG_RIDER_WAIT}
        FROM {{facts}} GROUP BY ALL""",
    # Pre-aggregate facts so the join processes one row per restaurant.
    "mart_restaurant_performance": f"""
        SELECT members.restaurant_id, {", ".join(RESTAURANT_LABELS)}, scores.* EXCEPT (member)
        FROM (
            SELECT {{key}} AS member, {_TOTAL_ORDERS}, {_TOTAL_REVENUE}, {_AVG_ORDER_VALUE},
                   {_AVG_RATING}, {_AVG_PREP_TIME}, {_AVG_RIDER_WAIT}
            FROM {{facts}} GROUP BY ALL
        ) AS scores
        JOIN {{restaurants}} AS members ON members.{{key}} = scores.member""",
    "mart_delivery_sla": f"""
        SELECT *,
               {rate_pct_sql("high_rider_wait_orders", "total_orders")} AS high_rider_wait_rate_pct
        FROM (
            SELECT order_date, order_hour, delivery_partner, {_TOTAL_ORDERS},
                   {_AVG_DISTANCE}, {_AVG_PREP_TIME}, {_AVG_RIDER_WAIT},
                   count_if({_IS_HIGH_WAIT}) AS high_rider_wait_orders
            FROM {{facts}} GROUP BY ALL
        )""",
}


def mart_daily_orders(facts: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, service times and delivery outcomes by day.

    A null status counts as neither delivered nor undelivered.
    """
    return facts.sparkSession.sql(MART_SQL["mart_daily_orders"], facts=facts)


def mart_hourly_demand(facts: DataFrame) -> DataFrame:
    """Aggregate demand and service times by hour of day across all dates."""
    return facts.sparkSession.sql(MART_SQL["mart_hourly_demand"], facts=facts)


def mart_restaurant_performance(
    facts: DataFrame, restaurants: DataFrame, key: str = "restaurant_key"
) -> DataFrame:
    """Compute performance metrics for each restaurant with facts. ``key`` is the join key."""
    query = MART_SQL["mart_restaurant_performance"].replace("{key}", key)
    return facts.sparkSession.sql(query, facts=facts, restaurants=restaurants)


def mart_delivery_sla(
    facts: DataFrame, wait_threshold: float = HIGH_WAIT_MINUTES
) -> DataFrame:
    """Compute service times and the high rider wait rate by date, hour and delivery partner."""
    query = MART_SQL["mart_delivery_sla"]
    return facts.sparkSession.sql(query, facts=facts, wait_threshold=wait_threshold)


def flag_delivery(
    facts: DataFrame, wait_threshold: float = HIGH_WAIT_MINUTES
) -> DataFrame:
    """Add the delivery flags counted by the marts. A flag is false when its input is null."""
    return facts.selectExpr(
        "*",
        f"({_IS_DELIVERED}) IS TRUE AS delivered",
        f"({_IS_UNDELIVERED}) IS TRUE AS undelivered",
        f"({_IS_HIGH_WAIT.format(wait_threshold=wait_threshold)}) IS TRUE AS high_wait",
    )


def add_rate_pct(df: DataFrame, output_col: str, part: str, whole: str) -> DataFrame:
    """Add the count ``part`` as a percentage of ``whole``, rounded to two decimal places."""
    return df.withColumn(output_col, expr(rate_pct_sql(part, whole)))


def kpi_demand(facts: DataFrame) -> DataFrame:
    """Compute total orders, revenue and average order value across all facts."""
    return facts.selectExpr(_TOTAL_ORDERS, _TOTAL_REVENUE, _AVG_ORDER_VALUE)


def kpi_peak_hour(hourly: DataFrame) -> DataFrame:
    """Return the busiest hour in the hourly mart, breaking ties by earliest hour."""
    non_null_hours = hourly.filter("order_hour IS NOT NULL").select(
        "order_hour", "total_orders"
    )
    return non_null_hours.orderBy(desc("total_orders"), "order_hour").limit(1)


def rider_wait_metrics(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the mean rider wait and high-wait rate, overall or by ``group_cols``."""
    metrics = (
        flag_delivery(facts)
        .groupBy(*group_cols)
        .agg(
            expr(_TOTAL_ORDERS),
            count_if("high_wait").alias("high_rider_wait_orders"),
            mean("rider_wait_time_minutes").alias("avg_rider_wait_minutes"),
        )
    )
    return add_rate_pct(
        metrics,
        "high_rider_wait_rate_pct",
        part="high_rider_wait_orders",
        whole="total_orders",
    )


def kpi_rider_wait(facts: DataFrame) -> DataFrame:
    """Compute the mean rider wait and high-wait rate across all facts."""
    return rider_wait_metrics(facts).select(
        "avg_rider_wait_minutes", "high_rider_wait_rate_pct"
    )


def kpi_top_restaurants(performance: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` restaurants by revenue, breaking ties by lowest ID."""
    sort_keys = (desc_nulls_last("total_revenue"), asc("restaurant_id"))
    rank = row_number().over(Window.orderBy(*sort_keys)).alias("revenue_rank")
    top = performance.orderBy(*sort_keys).limit(top_n)
    return top.select(
        rank, "restaurant_id", *RESTAURANT_LABELS, "total_orders", "total_revenue"
    )


def kpi_branch_count(restaurants: DataFrame) -> DataFrame:
    """Count distinct restaurant IDs per restaurant name."""
    return restaurants.groupBy("restaurant_name").agg(
        count_distinct("restaurant_id").alias("branch_count")
    )
