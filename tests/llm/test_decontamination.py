"""Tests that benchmark leaks are found within the edit distance limit, with no false positives."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderhouse.llm.cgk import find_closest_passage
from orderhouse.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    collect_sorted_tuples,
    words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance from ``pattern`` to a substring of ``text`` (full DP)."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80), st.lists(st.integers(0, 2))
)
def test_bit_parallel_edit_distance_is_exact(pattern, text):
    assert find_closest_passage(pattern, text)[0] == min_substring_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("index_chars", [2_000_000, 1500])
def test_recall_against_brute_force_with_no_false_positives(spark, index_chars):
    items = [words(length, length) for length in (6, 9, 15, 20, 22, 35, 50, 64, 150)]
    texts = []
    for seed in range(270):
        item = items[seed % len(items)]
        edited_item = apply_random_edits(
            item, [0, len(item) // 5, len(item) // 5, len(item) // 3][seed % 4], seed
        )
        texts.append(
            words(seed % 7 * 3, 1000 + seed)
            + edited_item
            + words(seed % 5 * 3, 2000 + seed)
        )
    expected = {
        (doc_id, item_id): edits
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min_substring_edit_distance(item, text)) <= len(item) // 5
    }
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = create_documents_df(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    leaks = find_leaks(docs, benchmark, index_chars=index_chars).collect()

    actual = {(leak.doc_id, leak.item_id): leak.edits for leak in leaks}
    assert actual.items() <= expected.items() and len(actual) >= 0.98 * len(expected)
    assert {pair for pair, edits in expected.items() if edits == 0} <= actual.keys()
    for leak in leaks:
        assert (
            min_substring_edit_distance(
                items[leak.item_id], texts[leak.doc_id][leak.start : leak.stop]
            )
            == leak.edits
        )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = " ".join(words(30, 1))
    reformatted = re.sub(" ", ",\n", item.upper())
    clean = [
        (1, None),
        (2, ""),
        (3, "the of and"),
        (None, "no id"),
        (4, "clean under a used id"),
    ]
    contaminated = [
        (4, item),
        (5, reformatted),
        (5, reformatted),
        (6, " ".join([*words(60_000, 2), item])),
    ]
    halves = [(7, item[: len(item) // 2]), (8, item[len(item) // 2 :])]
    docs = create_documents_df(spark, clean + contaminated + halves)
    items = [(1, item), (2, item), (3, None), (4, ""), (5, "the of and")]
    leaks = find_leaks(docs, create_documents_df(spark, items, BENCHMARK_SCHEMA))

    assert collect_sorted_tuples(
        drop_contaminated(docs, leaks)
    ) == collect_sorted_tuples(create_documents_df(spark, clean + halves))
    flags = {
        row.doc_id: tuple(row[1:]) for row in flag_contaminated(docs, leaks).collect()
    }
    assert flags[5] == flags[6] == (True, [1, 2], 0) and flags[1] == flags[None] == (
        False,
        [],
        None,
    )
    assert (
        find_leaks(docs, create_documents_df(spark, [], BENCHMARK_SCHEMA)).count() == 0
    )


def collect_leaks(spark, texts, items):
    benchmark = create_documents_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    leaks = find_leaks(create_documents_df(spark, enumerate(texts)), benchmark)
    return collect_sorted_tuples(leaks, "doc_id", "item_id", "edits")


def test_finds_embedded_items_in_scripts_without_spaces(spark):
    # The questions and their edited variants are synthetic.
    items = [
        "一列火车每小时行驶八十公里，三个小时以后它一共行驶了多少公里？",
        "りんごを三つ買うと代金は全部でいくらになりますか",
        "รถไฟวิ่งสามชั่วโมงได้ระยะทางกี่กิโลเมตร",
        "这是什么意思？",
    ]
    texts = [
        f"请看下面这道题{items[0]}答案见下页",
        f"問題です{items[1]}と聞かれた",
        f"คำถามคือ{items[2]}ครับ",
        items[0].replace("，", ", ").replace("？", "?"),
        items[0].replace("八", "九").replace("一共", ""),
        "一列火车停在车站里，这是什么意思？",
    ]
    expected = [(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 0, 0), (4, 0, 3)]
    assert collect_leaks(spark, texts, items) == expected


def test_finds_items_with_few_long_words_by_exact_match(spark):
    # The items and their edited variants are synthetic.
    task = "Differentiate mitochondrial oxidative phosphorylation mechanisms"
    compound = "Donaudampfschifffahrtsgesellschaftskapitän"
    texts = [
        f"First: {task.upper()}, briefly.",
        f"Der {compound} schläft.",
        task.replace("oxidative", "other"),
        *task.split(" ", 1),
        "What is it?",
        None,
    ]
    items = [task, compound, task, "What is it?", "？"]
    assert collect_leaks(spark, texts, items) == [(0, 0, 0), (0, 2, 0), (1, 1, 0)]
