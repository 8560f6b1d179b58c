"""Connected components of linked documents, within one task or across a distributed edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from orderhouse.operators.skew import join_aggregate
from orderhouse.session import ScratchSpace


class LocalComponents:
    """Union-find over one tile's nodes, so the tile emits one edge per node, not all pairs."""

    def __init__(self, num_nodes: int) -> None:
        self.lowest = np.arange(num_nodes)

    def merge(self, node: int, neighbours: np.ndarray) -> None:
        roots = np.append(self.lowest[neighbours], self.lowest[node])
        if roots.min() < roots.max():
            is_merged = np.zeros(len(self.lowest), bool)
            is_merged[roots] = True
            self.lowest[is_merged[self.lowest]] = roots.min()


def make_node_key(id_col: str, unique_col: str) -> Column:
    """Build a node key that sorts by id and uses ``unique_col`` to distinguish duplicate ids."""
    return struct(col(id_col).alias("id"), col(unique_col).alias("number"))


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node it is connected to.

    ``edges`` has two node columns. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star. Each step is one aggregation with a map-side combine and one
    join. The edge count never grows, and even long chains converge in few iterations.
    """
    edges = scratch.keep(_orient_edges(edges.toDF("node", "other")))
    while not _is_star_forest(edges):
        min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "other")
        edges = join_aggregate(edges, min_neighbours, ["other"], "left").selectExpr(
            "node", "coalesce(lowest, other) AS other"
        )
        edges = join_aggregate(edges, _get_min_neighbours(edges), ["node"]).selectExpr(
            "if(other = lowest, node, other) AS node", "lowest AS other"
        )
        edges = scratch.keep(edges.distinct())
    return edges.withColumnRenamed("other", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("greatest(node, other) AS node", "least(node, other) AS other")
    return edges.filter("node <> other").selectExpr(*endpoints).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node is a leaf (one edge out, none in) or a root (only edges in)."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, other, 0, 1) AS (node, down, up)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("down") + F.max("up")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0
