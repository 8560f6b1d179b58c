"""Tests that embedding groups match a brute-force all-pairs comparison."""

import numpy as np
import pytest

from orderhouse.llm.embeddings import find_embedding_groups, estimate_link_recall
from orderhouse.llm.quantizer import ProductQuantizer
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    get_component_min_ids,
    collect_sorted_tuples,
)

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_neighbours(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("tile_vectors", [4096, 100])
def test_groups_and_link_counts_match_brute_force(spark, tile_vectors):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.standard_normal((400, 30)))
    neighbours = generate_neighbours(base[:60], 0.97, rng)
    dense_cluster = generate_neighbours(np.repeat(base[-1:], 300, axis=0), 0.975, rng)
    below_threshold = generate_neighbours(base[60:120], 0.949, rng)
    vectors = np.vstack(
        [
            base,
            neighbours,
            generate_neighbours(neighbours, 0.97, rng),
            dense_cluster,
            below_threshold,
            neighbours[:9],
            3 * neighbours[:5],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()

    is_link = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    component_ids = get_component_min_ids(ids, np.argwhere(is_link).tolist())
    expected = zip(
        ids,
        is_link.sum(axis=1).tolist(),
        component_ids,
        map(int.__eq__, ids, component_ids),
    )
    embeddings_df = create_documents_df(spark, zip(ids, vectors.tolist()), SCHEMA)
    assert collect_sorted_tuples(
        find_embedding_groups(embeddings_df, tile_vectors=tile_vectors)
    ) == sort_rows(expected)


def test_recall_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.standard_normal((2000, 64)))
    vectors = np.vstack([base, generate_neighbours(base, 0.9501, rng)])
    embeddings_df = create_documents_df(spark, enumerate(vectors.tolist()), SCHEMA)
    groups_df = find_embedding_groups(embeddings_df, sample_values=64 * 1500)
    assert (
        0.99
        <= estimate_link_recall(embeddings_df, groups_df, every=3, tile_vectors=1000)
        <= 1
    )


def test_distance_error_is_bounded_by_quantization_error():
    vectors = normalize_vectors(
        np.random.default_rng(3).standard_normal((1000, 20))
    ).astype(np.float32)
    quantizer = ProductQuantizer(vectors, 1, 0.95, 0.99)
    _, codes, errors = quantizer.encode(vectors)
    exact_distances = np.linalg.norm(vectors[:, None] - vectors[:50], axis=2)
    assert (
        abs(quantizer.distances(vectors[:50], 0, codes) - exact_distances)
        <= errors[:, None] + 1e-3
    ).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    # The cosine similarity of these two vectors is exactly 19 / 20.
    on_threshold = [(20, [1.0, 0.0, 0.0, 0.0, 0.0]), (21, [19.0, 5.0, 3.0, 2.0, 1.0])]
    duplicates = [(31, [1.0, 2.0]), (31, [1.0, 2.0]), (30, [1e200, 2e200])]
    singletons = [(40, [1.0, 2.0, 0.0]), (None, [1.0, 2.0])]
    embeddings_df = create_documents_df(
        spark,
        [*enumerate(invalid_vectors), *on_threshold, *duplicates, *singletons],
        SCHEMA,
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 40, None]]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 2, 30, True),
        *[(31, 2, 30, False)] * 2,
    ]
    assert collect_sorted_tuples(find_embedding_groups(embeddings_df)) == sort_rows(
        expected
    )
