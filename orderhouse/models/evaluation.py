"""Evaluate models on held-out orders and store the metrics alongside each model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from orderhouse.session import single_row_df
from orderhouse.sources.store import Store

log = logging.getLogger(__name__)

QUALITY_TABLE = "quality"
_PROBABILITY_BINS = 10_000


def report_metrics(store: Store, metrics: DataFrame) -> None:
    """Save a single row of metrics to the ``quality`` table and log it."""
    log.info(
        "Quality of %s: %s",
        store.root,
        store.save(QUALITY_TABLE, metrics).first().asDict(),
    )


def evaluate_probabilities(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Compute the ROC AUC, mean predicted probability and observed positive rate.

    Probabilities are binned to four decimal places to bound the rows collected to the driver.
    """
    bins = predictions.groupBy(floor(col(probability_col) * _PROBABILITY_BINS)).agg(
        count_if(label_col), count_if(~col(label_col)), F.sum(probability_col)
    )
    positives = negatives = concordant_pairs = probability_sum = 0
    for _, bin_positives, bin_negatives, bin_probability_sum in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        probability_sum += bin_probability_sum
    totals = single_row_df(
        predictions.sparkSession,
        scored_rows=positives + negatives,
        positives=positives,
        ordered_pairs=float(concordant_pairs),
        all_pairs=float(positives * negatives),
        expected=float(probability_sum),
    )
    return totals.selectExpr(
        "bigint(scored_rows)",
        "try_divide(ordered_pairs, all_pairs) AS roc_auc",
        "try_divide(expected, scored_rows) AS mean_probability",
        "try_divide(positives, scored_rows) AS observed_share",
    )
