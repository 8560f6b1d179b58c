"""Customer analytics: RFM scores, cohort retention and repeat visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    datediff,
    expr,
    lag,
    lit,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from orderhouse.functions.measures import money_sum_or_zero
from orderhouse.functions.text import all_non_blank
from orderhouse.operators.demand import filter_timestamped_orders
from orderhouse.operators.skew import cumulative_value_counts
from orderhouse.operators.warehouse import add_date_and_hour
from orderhouse.session import materialize


def get_customer_orders(staging: DataFrame) -> DataFrame:
    """Keep staged rows with a customer ID and order time; add ``order_date`` and ``order_hour``."""
    return add_date_and_hour(
        filter_timestamped_orders(staging).filter(all_non_blank("customer_id"))
    )


def customer_rfm(staging: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to ``num_buckets`` by percentile rank.

    Each bucket's lower bound is computed first and customers are compared against those
    thresholds. This avoids a global sort and gives equal values the same score.
    """
    version = struct("load_date", "loaded_at", "total", "order_date")
    customers = materialize(
        get_customer_orders(staging)
        .filter(all_non_blank("order_id"))
        .groupBy("customer_id", "order_id")
        .agg(F.max(version).alias("kept"))
        .groupBy("customer_id")
        .agg(
            F.max(unix_date("kept.order_date")).alias("last_day"),
            count("*").alias("frequency"),
            money_sum_or_zero("kept.total").alias("monetary"),
        )
    )
    values = customers.unpivot(
        [], ["last_day", "frequency", "monetary"], "measure", "value"
    )
    thresholds = (
        cumulative_value_counts(values, ["measure"], "value")
        .groupBy(
            "measure",
            expr(f"int(1 + {num_buckets} * rows_below div group_rows) AS grade"),
        )
        .agg(F.min("value").alias("least"), F.max("value").alias("most"))
        .collect()
    )

    def score_measure(measure: str) -> Column:
        measure_thresholds = (row for row in thresholds if row.measure == measure)
        candidate_scores = (
            when(col(measure) >= row.least, row.grade) for row in measure_thresholds
        )
        return array_max(array(lit(1), *candidate_scores))

    as_of_day = max(
        (int(row.most) for row in thresholds if row.measure == "last_day"), default=0
    )
    return customers.select(
        "customer_id",
        (as_of_day - col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        score_measure("last_day").alias("r_score"),
        score_measure("frequency").alias("f_score"),
        score_measure("monetary").alias("m_score"),
    )


def customer_cohort_retention(staging: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first order week."""
    first_week = F.min("week").over(Window.partitionBy("customer_id"))
    # Every customer is active in week 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        get_customer_orders(staging)
        .select("customer_id", trunc("order_date", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", first_week)
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
        )
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", expr("active_customers / cohort_size"))
    )


def restaurant_repeat_customers(staging: DataFrame) -> DataFrame:
    """Compute each restaurant's repeat customer count and median days between visits.

    The median comes from a histogram of gap lengths, whose size is bounded by the date range.
    """
    visit_window = Window.partitionBy("restaurant_id", "customer_id").orderBy(
        "order_date"
    )
    restaurant_window = Window.partitionBy("restaurant_id")
    gap_histogram = (
        get_customer_orders(staging)
        .filter(all_non_blank("restaurant_id"))
        .select("restaurant_id", "customer_id", "order_date")
        .distinct()
        .withColumn("gap", datediff("order_date", lag("order_date").over(visit_window)))
        .withColumn("visit", row_number().over(visit_window))
        .groupBy("restaurant_id", "gap")
        .agg(
            count("*").alias("visits"),
            count("gap").alias("gaps"),
            expr("count_if(visit = 2) AS second_visits"),
        )
        .withColumn("gaps_so_far", F.sum("gaps").over(restaurant_window.orderBy("gap")))
        .withColumn("all_gaps", F.sum("gaps").over(restaurant_window))
    )
    lower_median = "min(if(2 * gaps_so_far >= all_gaps, gap, NULL))"
    upper_median = "min(if(2 * gaps_so_far > all_gaps, gap, NULL))"
    return gap_histogram.groupBy("restaurant_id").agg(
        F.sum("visits").alias("visits"),
        expr("sum(visits - gaps) AS customers"),
        F.sum("second_visits").alias("repeat_customers"),
        expr(f"({lower_median} + {upper_median}) / 2 AS median_gap_days"),
    )
