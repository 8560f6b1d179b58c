"""Menu and promotion analytics: item demand, frequent itemsets and discount performance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    posexplode_outer,
    product,
    rank,
    sort_array,
    try_divide,
)

from orderhouse.functions.measures import mean, money_sum, total_discount
from orderhouse.functions.text import (
    all_non_blank,
    extract_item_names,
    extract_item_quantities,
)
from orderhouse.operators.skew import join_dimension
from orderhouse.session import ScratchSpace, materialize, run_concurrently


def discount_performance(facts: DataFrame) -> DataFrame:
    """Compute each offer's usage, reach, cost and average subtotal relative to no-offer orders."""
    offers = materialize(
        facts.groupBy("discount_construct").agg(
            count("*").alias("total_orders"),
            count_distinct("customer_id").alias("customers"),
            money_sum(total_discount()).alias("total_discount"),
            money_sum("total_amount").alias("total_revenue"),
            mean("bill_subtotal").alias("avg_subtotal"),
        )
    )
    baseline_subtotal = (
        offers.filter("discount_construct IS NULL").select("avg_subtotal").scalar()
    )
    return offers.withColumn(
        "basket_ratio", try_divide("avg_subtotal", baseline_subtotal)
    )


def menu_item_demand(facts: DataFrame) -> DataFrame:
    """Count units and orders per restaurant and item, ranking each restaurant's items by units."""
    line_items = arrays_zip(
        extract_item_names("items_in_order").alias("item_name"),
        extract_item_quantities("items_in_order").alias("quantity"),
    )
    # Sorting makes duplicate items adjacent, so each order can be counted once per item.
    is_first_occurrence = "NOT (get(entries, pos - 1).item_name <=> col.item_name)"
    rank_window = Window.partitionBy("restaurant_id").orderBy(desc("units"))
    return (
        facts.select("restaurant_id", sort_array(line_items).alias("entries"))
        .select("*", posexplode_outer("entries"))
        .filter("pos IS NOT NULL")
        .groupBy("restaurant_id", "col.item_name")
        .agg(
            F.sum("col.quantity").alias("units"),
            expr(f"count_if({is_first_occurrence}) AS total_orders"),
        )
        .withColumn("item_rank", rank().over(rank_window))
    )


def frequent_item_sets(
    staging: DataFrame, one_in: int = 500, min_baskets: int = 5
) -> DataFrame:
    """Find itemsets with a support of at least ``1 / one_in`` and compute their lift.

    The search adds one item per level until no itemset is frequent, so there is no size limit.
    Infrequent items are pruned before baskets are collected, which bounds basket size even with a
    heavily skewed order id. Identical baskets are collapsed into one row weighted by their count.
    """
    items = explode(array_distinct(extract_item_names("items_in_order"))).alias("dish")
    with ScratchSpace(staging.sparkSession) as scratch:
        order_items = scratch.keep(
            staging.filter(all_non_blank("order_id")).select("order_id", items)
        )
        num_baskets, item_counts = run_concurrently(
            staging.sparkSession,
            order_items.select("order_id").distinct().count,
            lambda: scratch.keep(order_items.groupBy("dish").count()),
        )
        min_count = max(min_baskets, math.ceil(num_baskets / one_in))
        baskets = (
            join_dimension(
                order_items,
                item_counts.filter(col("count") >= min_count),
                "dish",
                "left_semi",
            )
            .groupBy("order_id")
            .agg(sort_array(collect_set("dish")).alias("rest"))
            .selectExpr("'' AS prefix", "rest", "1L AS baskets")
        )
        item_sets = reduce(
            DataFrame.union, _frequent_item_sets_by_size(baskets, min_count, scratch)
        )

        item_support = item_sets.filter("prefix = ''").selectExpr(
            "dish", f"baskets / {num_baskets} AS share"
        )
        members = item_sets.filter("prefix <> ''").selectExpr(
            "prefix || dish AS item_set",
            "baskets",
            "explode(split(prefix || dish, ', ')) AS member",
        )
        return materialize(
            members.join(item_support, expr("member = dish"))
            .groupBy("item_set", "baskets")
            .agg(
                count("*").cast("int").alias("set_size"),
                product("share").alias("by_chance"),
            )
            .withColumn("lift", col("baskets") / num_baskets / col("by_chance"))
            .select("item_set", "set_size", "baskets", "lift")
        )


def _frequent_item_sets_by_size(
    baskets: DataFrame, min_count: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size as a ``prefix`` and a final ``dish``.

    Each working row counts the ``baskets`` that share a frequent prefix and the same suffix
    (``rest``). Only frequent extensions of the prefix reach the next level, which avoids
    enumerating every subset of a large order. Rows are partitioned by prefix and suffix rather
    than by item.
    """
    basket_count = F.sum("baskets").alias("baskets")
    while True:
        baskets = scratch.keep(baskets.groupBy("prefix", "rest").agg(basket_count))
        candidates = (
            baskets.withColumn("dish", explode("rest"))
            .groupBy("prefix", "dish")
            .agg(basket_count)
        )
        yield (
            frequent_sets := scratch.keep(
                candidates.filter(col("baskets") >= min_count)
            )
        )

        extensions = frequent_sets.groupBy("prefix").agg(
            collect_list("dish").alias("dishes")
        )
        extensions = scratch.keep(extensions.filter("size(dishes) > 1"))
        if extensions.isEmpty():
            return
        baskets = (
            join_dimension(baskets, extensions, "prefix")
            .selectExpr("prefix", "baskets", "array_intersect(rest, dishes) AS rest")
            .selectExpr("*", "posexplode_outer(rest)")
            .filter("pos + 1 < size(rest)")
            .withColumn("prefix", expr("prefix || col || ', '"))
            .withColumn("rest", expr("slice(rest, pos + 2, size(rest))"))
        )
