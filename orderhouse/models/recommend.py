"""Recommend locally popular restaurants that a customer has not ordered from.

A customer's home is the subzone they order from most. Restaurants are ranked by customer count in
that subzone, falling back to its city and then to the global ranking. For a customer who has tried
``t`` restaurants, the top ``t + n`` of a ranking contain at least ``n`` new ones, so the exact top
recommendations can be computed without a cross join of customers and restaurants.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, row_number, when

from orderhouse.functions.clock import start_of_day
from orderhouse.functions.text import all_non_blank
from orderhouse.models.evaluation import report_metrics
from orderhouse.operators.customers import get_customer_orders
from orderhouse.operators.skew import (
    join_aggregate,
    join_dimension,
    add_row_number_by_count,
)
from orderhouse.session import materialize
from orderhouse.sources.lake import Lake

RECOMMENDATIONS_TABLE = "restaurant_suggestions"

_CUSTOMER_RESTAURANT_KEYS = ["customer_id", "restaurant_id"]
# An audience is a subzone, a city or all customers. Subzones and cities are keyed by name hash.
_GLOBAL_AUDIENCE = "0L"
_POSITIONS_PER_BLOCK = 256


def recommend_restaurants(
    lake: Lake, staging: DataFrame, cutoff: date, top_k: int = 5
) -> DataFrame:
    """Save ``top_k`` recommendations per customer, based on the orders before ``cutoff``.

    Their hit rate on later orders is stored alongside that of a global popularity baseline.
    """
    is_before_cutoff = col("order_placed_at") < start_of_day(cutoff)
    area = expr("struct(xxhash64(city, subzone, 1) AS subzone, xxhash64(city) AS city)")
    interactions = materialize(
        get_customer_orders(staging)
        .filter(all_non_blank("restaurant_id"))
        .groupBy(*_CUSTOMER_RESTAURANT_KEYS)
        .agg(
            count_if(is_before_cutoff).alias("orders"),
            F.max(when(is_before_cutoff, area)).alias("area"),
        )
    )
    history = interactions.filter("orders > 0")
    customers = materialize(_get_customer_homes(history))
    rankings = materialize(_rank_restaurants(history, customers))

    store = lake.report(RECOMMENDATIONS_TABLE)
    local_recs = _get_top_untried(
        _select_audiences(customers, rankings, top_k), rankings, history, top_k
    )
    recommendations = store.save("suggestions", local_recs)

    candidates = rankings.filter(f"audience = {_GLOBAL_AUDIENCE}")
    test_pairs = join_dimension(
        interactions.filter("orders = 0"), candidates, "restaurant_id", "left_semi"
    )
    test_customers = customers.join(
        test_pairs.select("customer_id").distinct(), "customer_id"
    )
    global_audience = test_customers.selectExpr(
        "customer_id", "tried", "0 AS reach", f"{_GLOBAL_AUDIENCE} AS audience"
    )
    baseline_recs = _get_top_untried(global_audience, rankings, history, top_k)
    report_metrics(
        store, _compute_hit_rates(test_pairs, recommendations, baseline_recs)
    )
    return recommendations


def _get_customer_homes(history: DataFrame) -> DataFrame:
    """Return each customer's ``home`` area and the number of restaurants they have ``tried``."""
    return (
        history.groupBy("customer_id", "area")
        .agg(F.sum("orders").alias("orders"), count("*").alias("tried"))
        .groupBy("customer_id")
        .agg(
            expr("max(struct(orders, area)).area AS home"),
            F.sum("tried").alias("tried"),
        )
    )


def _rank_restaurants(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank restaurants within each audience by descending customer count, as ``position``."""
    audiences_sql = (
        f"explode(array(home.subzone, home.city, {_GLOBAL_AUDIENCE})) AS audience"
    )
    popularity = (
        join_dimension(history, customers, "customer_id")
        .selectExpr("restaurant_id", audiences_sql)
        .groupBy("audience", "restaurant_id")
        .agg(count("*").alias("members"))
    )
    return add_row_number_by_count(
        materialize(popularity), ["audience"], "members", "restaurant_id"
    )


def _select_audiences(
    customers: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return each customer's audiences by ``reach``, widening only if a ranking is too short."""
    ranking_sizes = rankings.groupBy("audience").count()
    customers = customers.select("customer_id", "tried", "home.*")
    for level in ("subzone", "city"):
        customers = join_aggregate(
            customers, ranking_sizes.toDF(level, f"{level}_length"), [level]
        )
    audiences_sql = f"""posexplode(array(
        subzone,
        if(subzone_length < tried + {top_k}, city, NULL),
        if(city_length < tried + {top_k}, {_GLOBAL_AUDIENCE}, NULL)
    )) AS (reach, audience)"""
    return customers.selectExpr("customer_id", "tried", audiences_sql).filter(
        "audience IS NOT NULL"
    )


def _get_top_restaurants(
    audiences: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return the top ``tried + top_k`` restaurants for each customer and audience.

    Long order histories are exploded in blocks to spread the work across tasks. The top positions
    of the largest audiences are hot keys, so the join is salted.
    """
    block_size = _POSITIONS_PER_BLOCK
    max_position_sql = f"tried + {top_k}"
    join_key_sql = "concat_ws(':', audience, position) AS slot"
    candidate_positions = (
        audiences.selectExpr(
            "*", f"explode(sequence(1L, {max_position_sql}, {block_size})) AS first"
        )
        .repartition("customer_id", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {block_size - 1}, {max_position_sql}))) AS position",
        )
        .selectExpr("customer_id", "reach", "position", join_key_sql)
    )
    return join_dimension(
        candidate_positions, rankings.selectExpr(join_key_sql, "restaurant_id"), "slot"
    )


def _get_top_untried(
    audiences: DataFrame, rankings: DataFrame, history: DataFrame, top_k: int
) -> DataFrame:
    rank_window = Window.partitionBy("customer_id").orderBy("place")
    return (
        _get_top_restaurants(audiences, rankings, top_k)
        .join(history, _CUSTOMER_RESTAURANT_KEYS, "left_anti")
        .groupBy(*_CUSTOMER_RESTAURANT_KEYS)
        .agg(expr("min(struct(reach, position)) AS place"))
        .select("customer_id", row_number().over(rank_window), "restaurant_id")
        .toDF("customer_id", "suggestion_rank", "restaurant_id")
        .filter(col("suggestion_rank") <= top_k)
    )


def _compute_hit_rates(
    test_pairs: DataFrame, recommendations: DataFrame, baseline_recs: DataFrame
) -> DataFrame:
    """Compute the fraction of customers who try a recommendation, for the model and baseline.

    Only existing customers who later try a known restaurant for the first time are evaluated.
    """
    return (
        test_pairs.join(recommendations, _CUSTOMER_RESTAURANT_KEYS, "left")
        .join(
            baseline_recs.withColumnRenamed("suggestion_rank", "favourite_rank"),
            _CUSTOMER_RESTAURANT_KEYS,
            "left",
        )
        .groupBy("customer_id")
        .agg(
            expr("count(suggestion_rank) > 0 AS hit"),
            expr("count(favourite_rank) > 0 AS baseline_hit"),
        )
        .join(recommendations.filter("suggestion_rank = 1"), "customer_id")
        .selectExpr(
            "count(*) AS customers",
            "avg(int(hit)) AS hit_rate",
            "avg(int(baseline_hit)) AS baseline_hit_rate",
        )
    )
