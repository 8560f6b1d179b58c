"""Approximate aggregations using fixed-size, mergeable sketches to minimize shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    trunc,
    unix_date,
)

from orderhouse.operators.customers import get_customer_orders

# 2 ** 14 registers: 8 KiB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Number of intermediate tasks that merge per-task sketches before the final single-task merge.
_MERGE_TASKS = 256


def customer_sketches(staging: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer ids per city and order date."""
    sketch = hll_sketch_agg("customer_id", _HLL_BITS).alias("customers")
    return get_customer_orders(staging).groupBy("city", "order_date").agg(sketch)


def merge_customer_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches by city and order date. Merging the same orders again is idempotent."""
    merged = hll_union_agg("customers").alias("customers")
    return sketches.groupBy("city", "order_date").agg(merged)


def active_customers(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct customers per city, daily and over a trailing window of ``days`` days."""
    window = (
        Window.partitionBy("city")
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_sketch = hll_union_agg("customers").over(window)
    return sketches.select(
        "city",
        "order_date",
        hll_sketch_estimate("customers").alias("daily_customers"),
        hll_sketch_estimate(rolling_sketch).alias(f"customers_{days}d"),
    )


def approx_sla_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 preparation and rider wait times per city and month."""
    summary_structs = ", ".join(f"""struct(
            '{measure}' AS measure,
            count({measure}) AS measured_orders,
            percentile_approx({measure}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS quantiles
        )""" for measure in ("kpt_duration_minutes", "rider_wait_time_minutes"))
    return (
        facts.groupBy("city", trunc("order_date", "month").alias("order_month"))
        .agg(expr(f"array({summary_structs}) AS summaries"))
        .select("city", "order_month", inline("summaries"))
        .filter("measured_orders > 0")
        .selectExpr(
            "*", "quantiles[0] AS p50", "quantiles[1] AS p90", "quantiles[2] AS p99"
        )
        .drop("quantiles")
    )


def approx_heavy_hitters(staging: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find restaurants and customers that appear in at least ``1 / one_in`` of the rows.

    A frequent-items sketch with ``10 * one_in`` counters never underestimates, and overestimates
    by less than a third of the threshold. Every id above the threshold is therefore reported,
    and none below two thirds of it.
    """
    num_counters = 10 * one_in
    ids_expr = "stack(2, 'restaurant', restaurant_id, 'customer', customer_id) AS (kind, member_id)"
    return (
        staging.selectExpr(ids_expr, f"spark_partition_id() % {_MERGE_TASKS} AS merger")
        .filter("member_id IS NOT NULL")
        .groupBy("kind", "merger")
        .agg(
            expr(f"approx_top_k_accumulate(member_id, {num_counters}) AS summary"),
            count("*").alias("counted_rows"),
        )
        .groupBy("kind")
        .agg(
            expr(f"approx_top_k_combine(summary, {num_counters}) AS summary"),
            F.sum("counted_rows").alias("counted_rows"),
        )
        .selectExpr(
            "kind",
            f"inline(approx_top_k_estimate(summary, {2 * one_in}))",
            "counted_rows",
        )
        .toDF("kind", "member_id", "estimated_rows", "counted_rows")
        .filter(f"estimated_rows * {one_in} >= counted_rows")
    )
