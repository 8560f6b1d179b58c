"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from orderhouse.llm.divide_skip import InvertedIndex
from orderhouse.llm.jaccard import drop_near_duplicates, find_jaccard_groups
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    sort_rows,
    get_component_min_ids,
    collect_sorted_tuples,
    words,
)


def brute_force_clusters(rows, shingle_size, threshold):
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    ids = [doc_id for doc_id, _ in rows]
    valid_indices = [
        i for i, shingles in enumerate(shingle_sets) if shingles and ids[i] is not None
    ]
    links = []
    for a, b in combinations(valid_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            links.append((a, b))
    degrees = Counter(i for link in links for i in link)
    link_counts = [degrees[i] for i in range(len(rows))]
    return sort_rows(
        zip(ids, map(len, shingle_sets), get_component_min_ids(ids, links), link_counts)
    )


def build_corpus():
    rng = random.Random(3)
    cluster_base = words(120, 1)
    chain_doc = words(150, 2)
    long_doc = words(40_000, 3)
    texts = [
        apply_random_edits(cluster_base, rng.randint(0, 4), seed) for seed in range(130)
    ]
    for seed in range(8):
        texts.append(chain_doc := apply_random_edits(chain_doc, 2, seed))
    texts += [rng.choices("abc", k=rng.randint(1, 14)) for _ in range(80)]
    texts += [words(rng.randint(1, 80), seed) for seed in range(10, 40)]
    # The similarities of the last two pairs exactly equal the tested thresholds.
    letters = list("defghijklmnopq")
    texts += [
        long_doc,
        apply_random_edits(long_doc, 50, 1),
        letters[:12],
        letters[:11],
        letters[:9],
        letters[:8],
    ]
    edge_cases = [None, None, "", " \n", "Ab  É", "aB\tÉ", "ab é", "x" * 100_000]
    texts = [*map(" ".join, texts), *edge_cases]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], "another text under a used id"),
        (None, texts[0]),
    ]


@pytest.mark.parametrize(
    ("size", "threshold", "tile"), [(3, 0.9, 1 << 19), (5, 0.8, 9000)]
)
def test_groups_and_link_counts_match_brute_force(spark, size, threshold, tile):
    rows = build_corpus()
    groups_df = find_jaccard_groups(
        create_documents_df(spark, rows), size, threshold, tile_shingles=tile
    )
    assert groups_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert collect_sorted_tuples(groups_df) == brute_force_clusters(
        rows, size, threshold
    )


def test_divide_skip_finds_all_sets_meeting_min_overlap():
    rng = np.random.default_rng(0)
    for _ in range(200):
        membership = rng.random((30, 40)) < rng.random((30, 1))
        terms = np.flatnonzero(rng.random(30) < 0.7)
        min_overlap, candidate_ids = rng.integers(1, len(terms)), range(
            rng.integers(10), 35
        )
        matched_ids, overlaps = InvertedIndex(*np.nonzero(membership), 40).search(
            terms, min_overlap, candidate_ids
        )
        counts = membership[terms].sum(axis=0)
        assert dict(zip(matched_ids, overlaps)) == {
            i: counts[i] for i in candidate_ids if counts[i] >= min_overlap
        }


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = " ".join(words(200, 1))
    expected = [(2, text), (7, "unrelated"), (8, None), (9, None), (None, text)]
    docs_df = create_documents_df(
        spark, [*expected, (2, text), (4, text + " more"), (5, text.upper())]
    )
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(create_documents_df(spark, expected))
