"""Tests that the quality classifier, trained only on heuristics, agrees with human labels."""

import numpy as np

from orderhouse.llm import queries
from orderhouse.llm.quality import (
    LabelModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    collect_sorted_tuples,
    words,
)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    clean_accuracy = np.array([0.99, 0.9, 0.8, 0.95, 0.7])
    junk_accuracy = np.array([0.6, 0.9, 0.7, 0.8, 0.95])
    is_clean = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_clean, clean_accuracy, junk_accuracy
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2, 1, 2 * (is_correct == is_clean)
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert abs(model.clean_share - 0.7) < 0.02
    assert np.allclose(
        [model.accuracy_on_clean, model.accuracy_on_junk],
        [clean_accuracy, junk_accuracy],
        atol=0.02,
    )


def test_predictions_match_unseen_human_labels(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    scored_df = queries.document_quality(spark, sample_dir).join(labels_df, "doc_id")
    keep_rate_by_label = dict(
        scored_df.selectExpr("quality", "int(keep) AS keep")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.05


def test_handles_edge_case_rows(spark):
    # Synthetic low-quality documents.
    junk_texts = [
        " ".join(f"{word.upper()}!!!$$" for word in words(80, seed))
        for seed in range(20)
    ]
    clean_texts = [
        *(generate_prose(20 + seed, seed) for seed in range(100)),
        generate_prose(80_000, 1),
        "Short.",
    ]
    expected = [*enumerate(clean_texts), (0, clean_texts[0]), (None, clean_texts[1])]
    docs_df = create_documents_df(
        spark, [*expected, *enumerate([*junk_texts, None, "", " \n"], 500)]
    )
    model = fit_quality_model(docs_df, sample_size=100)
    assert collect_sorted_tuples(
        drop_low_quality(docs_df, model)
    ) == collect_sorted_tuples(create_documents_df(spark, expected))
    blank_scores_df = score_quality(docs_df.filter("doc_id >= 520"), model)
    assert (
        collect_sorted_tuples(blank_scores_df, "quality_score", "keep")
        == [(0.0, False)] * 3
    )


def test_keeps_all_rows_of_clean_corpus(spark):
    docs_df = create_documents_df(
        spark, ((seed, generate_prose(1 + seed, seed)) for seed in range(300))
    )
    assert drop_low_quality(docs_df, fit_quality_model(docs_df)).count() == 300
