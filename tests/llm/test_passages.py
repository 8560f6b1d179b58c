"""Tests that passage deduplication matches a brute-force comparison of all sliding windows."""

import random
import re

import pyarrow as pa
import pytest

from orderhouse.llm.passages import _scan_shard, remove_repeated_passages
from tests.llm.corpus import create_documents_df, apply_random_edits, sort_rows, words


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_deduplicate(rows, window_size):
    def sliding_windows(tokens):
        return enumerate(zip(*(tokens[start:] for start in range(window_size))))

    min_id_by_passage = {}
    for doc_id, text in rows:
        for _, passage in sliding_windows(split(text) if doc_id is not None else []):
            min_id_by_passage[passage] = min(
                min_id_by_passage.get(passage, doc_id), doc_id
            )
    results = []
    for doc_id, text in rows:
        tokens, removed_indices = split(text), set()
        for start, passage in sliding_windows(tokens if doc_id is not None else []):
            if min_id_by_passage[passage] < doc_id:
                removed_indices.update(range(start, start + window_size))
        remaining_tokens = [
            token for i, token in enumerate(tokens) if i not in removed_indices
        ]
        results.append((doc_id, len(tokens), len(removed_indices), remaining_tokens))
    return sort_rows(results)


def build_corpus():
    rng = random.Random(5)
    shared_passage = words(70, 1)
    base_doc = words(300, 2)
    long_doc = words(30_000, 3)
    texts = [
        words(rng.randint(0, 60), seed) + shared_passage + words(9, -seed)
        for seed in range(10, 70)
    ]
    texts += [
        apply_random_edits(base_doc, rng.randint(0, 3), seed) for seed in range(30)
    ]
    texts += [
        rng.choices(["a", "b", "é"], [9, 1, 1], k=rng.randint(1, 200))
        for _ in range(40)
    ]
    texts += [["la"] * count for count in (49, 50, 400, 1000)]
    texts += [
        long_doc,
        long_doc[100:149],
        long_doc[200:250],
        long_doc[20_000:],
        words(60, 4) * 2,
        ["y" * 50_000] * 3,
    ]
    texts = [rng.choice([" ", "\n", " \t "]).join(text) for text in texts] + [
        None,
        "",
        " ",
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    unique_text = " ".join(words(80, 5))
    return [
        *rows,
        rows[0],
        (rows[1][0], texts[70]),
        (None, texts[0]),
        (2000, unique_text),
        (2000, unique_text),
    ]


@pytest.mark.parametrize(
    ("window", "shard_words"), [(50, 1 << 16), (50, 1000), (6, 300)]
)
def test_removed_words_match_brute_force(spark, window, shard_words):
    rows = build_corpus()
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, shard_words=shard_words
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split(row.text))
        for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == brute_force_deduplicate(rows, window)


def test_preserves_remaining_text_and_other_columns(spark):
    rows = [
        (1, "a b c d"),
        (2, " Keep\nthis: a  b c d\tand\n\nb c d "),
        (3, None),
        (4, "A b c"),
    ]
    deduped_rows = (
        remove_repeated_passages(create_documents_df(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduped_rows] == [
        "a b c d",
        " Keep\nthis: and\n\n",
        None,
        "A b c",
    ]
    assert [tuple(span) for span in deduped_rows[1].removed] == [(2, 6), (7, 10)]
    assert (
        deduped_rows[1].n_words,
        deduped_rows[1].n_removed,
        deduped_rows[1].spans,
        deduped_rows[1]["a.b"],
    ) == (10, 7, "extra", "extra")


def test_scan_shard_returns_one_row_per_segment_regardless_of_span_count():
    texts = [
        "a b c d e f",
        "a b c d e f g h",
        "b c d",
        "c d e",
        "a b c d e f g h",
        "x y z",
    ]
    ids = list(range(1, len(texts) + 1))
    shard = pa.table(
        {"anchor": ids, "digest": ids, "doc_id": ids, "last_id": ids, "text": texts}
    )
    _, digests, first_sources, spans = _scan_shard(3, shard)
    assert digests.tolist() == [1, 2, 3, 4, 5]
    assert first_sources.tolist() == [1] * 5
    assert [tuple(span.values()) for span in spans[4].as_py()] == [(0, 6, 1), (4, 8, 2)]


@pytest.fixture
def largest_join(spark, monkeypatch):
    """Provide a helper that checks removal against brute force and returns the max join row count."""
    df_class, row_counts = type(spark.range(0)), []
    original_join = df_class.join

    def counting_join(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        row_counts.append(joined_df.count())
        return joined_df

    def measure_max_join_rows(rows, **options):
        row_counts.clear()
        deduped_rows = remove_repeated_passages(
            create_documents_df(spark, rows), 50, **options
        ).collect()
        actual = [
            (row.doc_id, row.n_words, row.n_removed, split(row.text))
            for row in deduped_rows
        ]
        assert sort_rows(actual) == brute_force_deduplicate(rows, 50)
        return max(row_counts)

    monkeypatch.setattr(df_class, "join", counting_join)
    return measure_max_join_rows


def test_skewed_passage_exceeding_one_shard_does_not_increase_join_size(largest_join):
    texts = [
        " ".join(words(30, seed) + words(55, 0) + words(30, 1000 + seed))
        for seed in range(1, 101)
    ]
    rows = list(enumerate(texts * 3))
    assert largest_join(rows, shard_words=2000) <= largest_join(rows)


def test_duplicate_rows_with_same_id_do_not_cause_join_fanout(largest_join):
    text = " ".join(words(50, 1))
    rows = [(0, text)] * 20 + [(doc_id, text) for doc_id in range(1, 21)]
    assert largest_join(rows) <= len(rows)


def test_detects_duplicate_windows_across_shards(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abc", k=rng.randint(5, 25))) for _ in range(80)]
    rows = [(rng.randrange(60), text) for text in texts + texts[:10]]
    deduped_rows = remove_repeated_passages(
        create_documents_df(spark, rows), 6, shard_words=6
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split(row.text))
        for row in deduped_rows
    ]
    assert sort_rows(actual) == brute_force_deduplicate(rows, 6)
