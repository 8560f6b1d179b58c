"""Graph algorithms for restaurant entity resolution and customer switching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from orderhouse.functions.text import all_non_blank, lower_ascii
from orderhouse.operators.customers import get_customer_orders
from orderhouse.operators.skew import join_aggregate, add_previous_value
from orderhouse.schema import RESTAURANT_LABELS
from orderhouse.session import ScratchSpace, materialize


def restaurant_identity_groups(staging: DataFrame) -> DataFrame:
    """Group restaurant IDs that are transitively connected by a shared name, subzone and city.

    Each ID is linked only to the lowest ID with the same match key, so a common key does not
    generate all pairs.
    """
    match_key = struct(
        *(lower_ascii(trim(name)).alias(name) for name in RESTAURANT_LABELS)
    )
    listings = materialize(
        staging.filter(all_non_blank("restaurant_id"))
        .select("restaurant_id", *RESTAURANT_LABELS)
        .distinct()
        .select(
            col("restaurant_id").alias("node"),
            when(all_non_blank(*RESTAURANT_LABELS), match_key).alias("label"),
        )
    )
    keyed_listings = listings.filter("label IS NOT NULL")
    min_ids = keyed_listings.groupBy("label").agg(F.min("node").alias("other"))
    edges = join_aggregate(keyed_listings, min_ids, ["label"]).select("node", "other")

    members = materialize(
        listings.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .selectExpr("node AS restaurant_id", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("restaurant_id").alias("group_id"), count("*").alias("group_size")
    )
    return join_aggregate(members, groups, ["component"]).drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with a ``component``, given edges from ``node`` to ``other``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the lowest hash. Each iteration removes a constant fraction of the nodes on
    average, so even long chains converge in O(log n) iterations over a shrinking graph.
    """
    contractions = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        neighbours_sql = "stack(4, node, node, node, other, other, node, other, other) AS (node, neighbour)"
        sort_key = struct(xxhash64("neighbour", lit(len(contractions))), "neighbour")
        representative = F.min(sort_key).neighbour.alias("component")
        contraction = materialize(
            edges.selectExpr(neighbours_sql).groupBy("node").agg(representative)
        )
        contractions.append(contraction)
        for endpoint in ("node", "other"):
            edges = edges.join(
                contraction.withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(_normalize_edges(edges))

    components = edges.selectExpr("node", "other AS component")
    for contraction in reversed(contractions):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = contraction.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def restaurant_switch_rank(
    staging: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the graph of customer switches from one restaurant to the next."""
    visits = (
        get_customer_orders(staging)
        .filter(all_non_blank("restaurant_id"))
        .select("customer_id", "order_placed_at", "restaurant_id")
        .distinct()
    )
    # Visits that are not switches get a null source, which keeps their restaurant in the graph.
    transitions = materialize(
        add_previous_value(visits, "customer_id", "order_placed_at", "restaurant_id")
        .selectExpr(
            "nullif(previous, restaurant_id) AS source", "restaurant_id AS target"
        )
        .groupBy("source", "target")
        .agg(count("source").alias("switches"))
    )
    endpoints_sql = "stack(2, target, switches, 0L, source, 0L, switches) AS (node, inward, outward)"
    degrees = materialize(
        transitions.selectExpr(endpoints_sql)
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.sum("inward").alias("switches_in"), F.sum("outward").alias("switches_out")
        )
    )
    edges = transitions.join(degrees, expr("source = node")).selectExpr(
        "node", "target", "switches / switches_out AS share"
    )
    return page_rank(degrees, edges, iterations, damping).withColumnRenamed(
        "node", "restaurant_id"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to each ``node``, given edges to ``target`` weighted by ``share``.

    Dangling nodes distribute their score evenly across all nodes. Each score is therefore the sum
    of incoming contributions plus a uniform base score, chosen so that scores sum to 1. Each
    iteration needs one join and one aggregation, with the total observed during the write.
    """
    node_count = max(nodes.count(), 1)
    base_score = 1 / node_count
    incoming_score = coalesce("received", lit(0.0))
    with ScratchSpace(nodes.sparkSession) as scratch:
        edges = scratch.keep(edges)
        contributions = edges.selectExpr("node", "share AS received").limit(0)
        for _ in range(0 if edges.isEmpty() else iterations):
            observation = Observation()
            contributions = scratch.keep(
                edges.join(contributions, "node", "left")
                .groupBy(col("target").alias("node"))
                .agg(
                    (
                        damping * F.sum(col("share") * (base_score + incoming_score))
                    ).alias("received")
                )
                .observe(observation, F.sum("received").alias("total"))
            )
            base_score = (1 - observation.get["total"]) / node_count
        scored = nodes.join(contributions, "node", "left")
        return materialize(
            scored.select(*nodes.columns, (base_score + incoming_score).alias("score"))
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoint_exprs = ("least(node, other) AS node", "greatest(node, other) AS other")
    return edges.filter("node <> other").selectExpr(*endpoint_exprs).distinct()
