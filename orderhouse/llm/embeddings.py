"""Group near-duplicate embeddings using product quantisation and exact cosine verification.

Each distinct vector is indexed in one inverted (IVF) list and probes its few nearest lists, where
lookup tables estimate its distance to each member. The estimation error is bounded by the member's
known quantisation error, so pruning never drops a true link. The remaining pairs are verified by
exact cosine similarity. Large lists are searched in tiles of bounded size, and each tile emits one
row per vector rather than one per pair.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
)

from orderhouse.llm.batches import add_columns, to_bytes_and_offsets, map_groups
from orderhouse.llm.components import (
    LocalComponents,
    make_node_key,
    find_connected_components,
)
from orderhouse.llm.joins import ScratchTables
from orderhouse.llm.quantizer import ROUNDING_TOLERANCE, ProductQuantizer
from orderhouse.llm.words import lookup_sorted
from orderhouse.operators.skew import join_aggregate
from orderhouse.session import materialize

_FINGERPRINT_COLUMNS = ["print_high", "print_low"]
_QUERY_BATCH_SIZE = 256


def find_embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    target_recall: float = 0.9995,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_values: int = 1 << 21,
    tile_vectors: int = 4096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. There are
    no false positives; recall is about ``target_recall`` at the threshold and higher for closer
    pairs. ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id in
    the connected component, and the row with that id is kept.

    Vectors that are null, empty, all zero, or contain null or non-finite values are never linked,
    nor are rows with a null id or vectors of different lengths. Duplicate rows link to each other.
    Other columns are ignored, and empty input produces an empty result.

    The quantiser is fitted on a sample of at most ``sample_values`` scalar values, with at most one
    inverted list per eight sampled vectors. ``tile_vectors`` bounds memory use per task.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be over 0 and at most 1")
    prepared = _prepare_embeddings(embeddings, id_col, vector_col)
    with ScratchTables(embeddings.sparkSession) as scratch:
        distinct_vectors = scratch.keep(
            prepared.filter("can_link")
            .groupBy(*_FINGERPRINT_COLUMNS, "vector")
            .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
            .withColumn("number", monotonically_increasing_id())
        )
        quantizer = _fit_quantizer(
            distinct_vectors, threshold, target_recall, sample_values
        )
        quantizer_bc = embeddings.sparkSession.sparkContext.broadcast(quantizer)
        encoding_schema = "home int, probed array<long>, codes binary, error float"
        encoded = add_columns(
            distinct_vectors,
            [col("vector")],
            partial(_encode_vectors, quantizer_bc),
            encoding_schema,
        )
        edges = scratch.keep(
            map_groups(
                _assign_tiles(
                    scratch.keep(encoded.drop(*_FINGERPRINT_COLUMNS)), tile_vectors
                ),
                ["list", "block", "part"],
                partial(_search_tile, quantizer_bc, threshold),
                "vec_id long, number long, lowest_id long, lowest_number long, links long",
            )
        )
        endpoints = (
            make_node_key("vec_id", "number"),
            make_node_key("lowest_id", "lowest_number"),
        )
        link_counts = edges.groupBy("number").agg(F.sum("links").alias("links"))
        assignments = (
            distinct_vectors.join(link_counts, "number", "left")
            .join(
                find_connected_components(edges.select(*endpoints), scratch),
                endpoints[0] == col("node"),
                "left",
            )
            .selectExpr(
                *_FINGERPRINT_COLUMNS,
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(component.id, vec_id) AS component_id",
            )
        )
        linked = join_aggregate(
            prepared.filter("can_link").drop("vector"),
            assignments,
            _FINGERPRINT_COLUMNS,
        )
        return materialize(
            linked.select("vec_id", "n_links", "component_id")
            .union(prepared.filter("NOT can_link").selectExpr("vec_id", "0L", "vec_id"))
            .withColumn("kept", expr("vec_id <=> component_id"))
        )


def estimate_link_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    threshold: float = 0.95,
    every: int = 50,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_vectors: int = 2048,
) -> float:
    """Estimate the link recall of ``find_embedding_groups``; return 1 if there are no true links.

    Rows whose id is divisible by ``every`` are compared with all rows by brute force, in blocks.
    Ids are assumed to be unique.
    """

    def count_links(tile: pa.Table) -> list:
        (queries, query_lengths), (members, member_lengths) = (
            _to_padded_matrix(tile.filter(side)["vector"], max_dim)
            for side in (is_query, ~is_query)
        )
        query_ids, member_ids = (
            tile.filter(side)["vec_id"].to_numpy() for side in (is_query, ~is_query)
        )
        comparable = (query_lengths[:, None] == member_lengths) & (
            query_ids[:, None] != member_ids
        )
        return [
            [np.sum(comparable & (_cosine_similarities(queries, members) >= threshold))]
        ]

    is_query = pc.field("asks")
    is_sampled = col("vec_id") % every == 0
    prepared = _prepare_embeddings(embeddings, id_col, vector_col).filter("can_link")
    max_dim = prepared.agg(F.max(size("vector"))).first()[0]
    prepared = prepared.select(
        "vec_id", col("vec_id").alias("number"), "vector", lit(0).alias("list")
    )
    tiles = _build_tile_grid(prepared.filter(is_sampled), prepared, tile_vectors)
    link_counts = map_groups(
        tiles, ["list", "block", "part"], count_links, "links long"
    )
    true_links = link_counts.agg(F.sum("links")).first()[0]
    found_links = groups.filter(is_sampled).agg(F.sum("n_links")).first()[0]
    return found_links / true_links if true_links else 1.0


def _prepare_embeddings(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return embeddings.select(
        col(id_col).cast("long").alias("vec_id"), col(vector_col).alias("vector")
    ).selectExpr(
        "*",
        f"(vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)) IS TRUE AS can_link",
        "xxhash64(vector) AS print_high",
        "xxhash64(1, reverse(vector)) AS print_low",
    )


def _fit_quantizer(
    distinct_vectors: DataFrame,
    threshold: float,
    target_recall: float,
    sample_values: int,
) -> ProductQuantizer | None:
    num_vectors, max_dim = distinct_vectors.agg(
        count("*"), F.max(size("vector"))
    ).first()
    if not num_vectors:
        return None
    max_samples = max(sample_values // max_dim, 64)
    sample = distinct_vectors.filter(
        pmod("print_low", lit(num_vectors)) < max_samples
    ).limit(max_samples)
    vectors = (
        sample.select("print_low", "vector").toArrow().sort_by("print_low")["vector"]
    )
    num_lists = max(min(2 * math.isqrt(num_vectors), len(vectors) // 8), 1)
    return ProductQuantizer(
        _l2_normalise(_to_padded_matrix(vectors, max_dim)[0]),
        num_lists,
        threshold,
        target_recall,
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a zero-padded matrix, along with their original lengths.

    Each row is scaled by a power of two so that squaring its values cannot overflow.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = (
        pc.list_flatten(vectors).cast("double").to_numpy()
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents), lengths


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer(np.sum(left**2, axis=1), np.sum(right**2, axis=1)))
    )


def _encode_vectors(quantizer: Broadcast, vectors: pa.Array) -> list:
    unit_vectors = _l2_normalise(
        _to_padded_matrix(vectors, quantizer.value.centres.shape[1])[0]
    )
    list_ids, codes, errors = quantizer.value.encode(unit_vectors)
    return [
        list_ids,
        quantizer.value.probes(unit_vectors),
        list(map(bytes, codes)),
        errors,
    ]


def _assign_tiles(encoded: DataFrame, tile_vectors: int) -> DataFrame:
    queries = encoded.withColumn("list", explode("probed")).drop(
        "probed", "codes", "error"
    )
    return _build_tile_grid(
        queries, encoded.withColumn("list", col("home")), tile_vectors
    )


def _build_tile_grid(
    queries: DataFrame, members: DataFrame, tile_vectors: int
) -> DataFrame:
    """Replicate rows to pair each query ``block`` with each member ``part`` of the same list."""
    combined = queries.withColumn("asks", lit(True)).unionByName(
        members.withColumn("asks", lit(False)), allowMissingColumns=True
    )
    grid_shapes = combined.groupBy("list").agg(
        ceil(count_if("asks") / tile_vectors).alias("blocks"),
        ceil(count_if(~col("asks")) / tile_vectors).alias("parts"),
    )
    return (
        join_aggregate(
            combined, grid_shapes.filter("blocks > 0 AND parts > 0"), ["list"]
        )
        .withColumn("own", expr("pmod(xxhash64(number), if(asks, blocks, parts))"))
        .withColumn("other", expr("explode(sequence(0L, if(asks, parts, blocks) - 1))"))
        .selectExpr(
            *combined.columns,
            "if(asks, own, other) AS block",
            "if(asks, other, own) AS part",
        )
    )


def _search_tile(shared: Broadcast, threshold: float, tile: pa.Table) -> list:
    """Count a tile's links at both endpoints and map each to its local component's smallest id."""
    quantizer, tile = shared.value, tile.sort_by("vec_id")
    ids, row_ids, copy_counts, list_ids, is_query = (
        tile[name].to_numpy() for name in ("vec_id", "number", "copies", "home", "asks")
    )
    vectors, lengths = _to_padded_matrix(tile["vector"], quantizer.centres.shape[1])
    members = np.flatnonzero(~is_query)
    queries = np.flatnonzero(is_query)
    if not len(members):
        return [[]] * 5
    codes = to_bytes_and_offsets(tile["codes"].take(members).combine_chunks())[
        0
    ].reshape(len(members), -1)
    max_distances = (
        math.sqrt(2 - 2 * threshold)
        + tile["error"].take(members).to_numpy()
        + ROUNDING_TOLERANCE
    )
    probed = tile["probed"].combine_chunks()
    probe_keys = (
        probed.value_parent_indices().to_numpy() << 32 | probed.flatten().to_numpy()
    )

    components = LocalComponents(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[offset : offset + _QUERY_BATCH_SIZE]
        approx_distances = quantizer.distances(
            _l2_normalise(vectors[batch]), tile["list"][0].as_py(), codes
        )
        is_candidate = (approx_distances.T <= max_distances) & (
            row_ids[batch, None] != row_ids[members]
        )
        query_mask = is_candidate.any(axis=1)
        member_mask = is_candidate.any(axis=0)
        batch = batch[query_mask]
        candidates = members[member_mask]
        is_link = is_candidate[query_mask][:, member_mask] & (
            _cosine_similarities(vectors[batch], vectors[candidates]) >= threshold
        )
        is_link &= lengths[batch, None] == lengths[candidates]
        for row in np.flatnonzero(is_link.any(axis=1)):
            query = batch[row]
            neighbours = candidates[is_link[row]]
            components.merge(query, neighbours)
            # Avoid double-counting pairs found in the inverted lists of both endpoints.
            is_one_way = (
                lookup_sorted(probe_keys, neighbours << 32 | list_ids[query]) < 0
            )
            neighbours = neighbours[is_one_way | (row_ids[neighbours] > row_ids[query])]
            link_counts[query] += copy_counts[neighbours].sum()
            link_counts[neighbours] += copy_counts[query]
    linked = np.flatnonzero(
        (link_counts > 0) | (components.lowest != np.arange(len(tile)))
    )
    roots = components.lowest[linked]
    return [
        ids[linked],
        row_ids[linked],
        ids[roots],
        row_ids[roots],
        link_counts[linked],
    ]
