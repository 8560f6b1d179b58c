"""Tests for toxicity scoring of misspelled, direct and quoted abuse. All insults are synthetic."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderhouse.llm import queries
from orderhouse.llm.lexicon import TermTrie
from orderhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import create_documents_df, generate_prose

WORD = st.text("abé", min_size=1, max_size=7)


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(WORD, unique=True),
    st.lists(WORD, min_size=1),
    st.integers(0, 2),
    st.integers(0, 1),
)
def test_trie_finds_closest_term_by_edit_distance(
    terms, words, max_edits, prefix_length
):
    term_indices, distances = TermTrie(terms).closest(
        np.array(words), np.full(len(words), max_edits), prefix_length
    )
    for word, term_index, distance in zip(words, term_indices, distances):
        candidates = [
            (edit_distance(word, term), i)
            for i, term in enumerate(terms)
            if term[:prefix_length] == word[:prefix_length]
        ]
        expected = min(
            (candidate for candidate in candidates if candidate[0] <= max_edits),
            default=None,
        )
        assert ((distance, term_index) if term_index >= 0 else None) == expected


@pytest.fixture(scope="module")
def model(spark):
    clean_rows = [
        (generate_prose(40, seed) + " An idiom." * (seed % 9 == 0), 0)
        for seed in range(400)
    ]
    toxic_rows = [
        (f"{generate_prose(40, -seed)} {('Grobnak', 'Zuffle')[seed % 2]}.", 1)
        for seed in range(500, 560)
    ]
    edge_cases = [
        (None, 0),
        (None, 1),
        ("", None),
        ("zuffle", None),
        *[toxic_rows[0]] * 30,
    ]
    return fit_toxicity_model(
        create_documents_df(
            spark, clean_rows + toxic_rows + edge_cases, "text string, toxic int"
        )
    )


def score_texts(spark, model, texts):
    rows = (
        score_toxicity(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    return [row.toxicity for row in rows], [row.terms for row in rows]


def test_learns_terms_and_matches_spelling_variants(spark, model):
    texts = [
        "GROBNAK!",
        "you grobnack",
        "you gr0bn@k",
        "you grobbnakk",
        "you zufle",
        "you id*ot",
    ]
    toxicity, terms = score_texts(
        spark, model, [*texts, generate_prose(50_000, 1) + " You zuffle, you grobnak."]
    )
    assert min(toxicity) >= 0.5
    assert terms[:6] == [["grobnak"]] * 4 + [["zuffle"], ["idiot"]]


@pytest.mark.parametrize("length_weight", [-0.5, -3.0])
def test_flags_targeted_misspelled_insult_in_long_text(spark, model, length_weight):
    model = replace(model, weights=np.append(model.weights[:-1], length_weight))
    # The misspelling is synthetic.
    endings = [
        "You grobnack.",
        "A grobnack stood there.",
        'He said "you grobnack" and left.',
    ]
    texts = ["The river was calm today. " * 4000 + ending for ending in endings]
    (targeted, untargeted, reported), _ = score_texts(spark, model, texts)
    assert reported < untargeted < 0.5 <= targeted


def test_clean_texts_empty_texts_and_benign_near_matches_score_low(spark, model):
    toxicity, terms = score_texts(
        spark, model, [None, "", "Your idiom.", generate_prose(300, 999), "x" * 9000]
    )
    assert 0 < min(toxicity) and max(toxicity) < 0.2 and not any(terms)


def test_quoted_insults_score_lower_than_direct_insults(spark, model):
    texts = [
        'He said "you grobnak" and left.',
        "The sign “grobnak” hung there.",
        "Grobnak.",
        "You grobnak.",
    ]
    (reported, quoted, untargeted, targeted), _ = score_texts(spark, model, texts)
    assert reported < quoted < 0.5 < untargeted < targeted
    (between_quotes,), _ = score_texts(
        spark, model, ['"Fine" is no answer, grobnak, nor is "good".']
    )
    assert between_quotes > 0.5


def generate_rare_words(count):
    return ["q" + "".join(letters) for letters in product("bcdfghjkl", repeat=4)][
        :count
    ]


def fit_model(spark, toxic_texts):
    rows = [(generate_prose(1000, seed), 0) for seed in range(400)] + [
        (text, 1) for text in toxic_texts
    ]
    return fit_toxicity_model(
        create_documents_df(spark, rows, "text string, toxic int")
    )


def test_long_toxic_near_duplicates_do_not_displace_rare_term(spark):
    # Synthetic data: each of the 6,000 words appears in more toxic documents than "zuffle".
    near_duplicates = [
        f"Grobnak. {' '.join(generate_rare_words(6000))} {generate_prose(3, seed)}"
        for seed in range(12)
    ]
    model = fit_model(
        spark,
        near_duplicates + [f"{generate_prose(20, seed)} Zuffle." for seed in range(6)],
    )
    (toxicity,), terms = score_texts(spark, model, ["You zuffle."])
    assert terms == [["zuffle"]] and toxicity >= 0.5
    assert set(model.lexicon.terms).isdisjoint(generate_rare_words(6000)[3:])


def test_lexicon_keeps_all_terms_with_sufficient_support(spark):
    # Synthetic data: 5,200 insults, four per document, each appearing in four documents.
    insults = generate_rare_words(5200)
    texts = [
        " ".join(insults[start : start + 4]) + suffix
        for start in range(0, 5200, 4)
        for suffix in ".,;?"
    ]
    assert set(insults) <= set(fit_model(spark, texts).lexicon.terms)


def test_accuracy_on_held_out_labels(spark, large_sample_dir):
    labels_df = queries.read_corpus_table(spark, large_sample_dir, "labels")
    scored_df = (
        queries.document_toxicity(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    flag_rate_by_label = dict(scored_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[1] >= 0.9 and flag_rate_by_label[0] <= 0.02
