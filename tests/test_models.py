"""Tests that models beat naive baselines on holdout orders, avoid leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr

from orderhouse import Lake
from orderhouse.models import forecast, orders, recommend, retention, segments, themes
from orderhouse.operators.warehouse import order_facts
from orderhouse.queries import models as queries
from orderhouse.queries.models import CUTOFF_DATE
from orderhouse.sources.tables import read_table
from tests.support import connect_duckdb, collect_rows, create_staged_df, collect_values

KNOWN_CUSTOMERS_SQL = """FROM stg_orders
    WHERE trim(customer_id, ' ') <> '' AND order_placed_at IS NOT NULL"""


@pytest.fixture
def staging(spark, sample_dir):
    return read_table(spark, sample_dir, "stg_orders")


def get_quality_metrics(lake, model_name):
    return lake.report(model_name).read("quality").first()


def roc_auc(scored_pdf, probability_col, label_col):
    is_positive = scored_pdf[label_col].to_numpy()
    score_diffs = np.subtract.outer(
        *(
            scored_pdf[probability_col].to_numpy()[mask]
            for mask in (is_positive, ~is_positive)
        )
    )
    return (np.sign(score_diffs).mean() + 1) / 2


@pytest.mark.parametrize(
    ("data", "limit"), [("sample_dir", 0.95), ("large_sample_dir", 0.5)]
)
def test_forecast_beats_constant_baseline(spark, lake, request, data, limit):
    data_dir = request.getfixturevalue(data)
    history_sql = f"FROM stg_orders WHERE trim(city, ' ') <> '' AND order_placed_at < '{CUTOFF_DATE}'"
    hourly_mean_sql = f"count(*) / 24 / (DATE '{CUTOFF_DATE}' - min(min(order_placed_at)) OVER ()::DATE)"
    baselines = dict(
        connect_duckdb(data_dir)
        .execute(f"SELECT city, {hourly_mean_sql} {history_sql} GROUP BY 1")
        .fetchall()
    )

    staging_df = read_table(spark, data_dir, "stg_orders")
    result_pdf = forecast.forecast_hourly_demand(
        lake, staging_df, CUTOFF_DATE
    ).toPandas()
    sse = ((result_pdf.forecast_orders - result_pdf.actual_orders) ** 2).sum()
    baseline_sse = (
        (result_pdf.city.map(baselines) - result_pdf.actual_orders) ** 2
    ).sum()
    assert len(result_pdf) == len(baselines) * 14 * 24
    assert sse <= limit * baseline_sse
    assert tuple(get_quality_metrics(lake, forecast.FORECAST_TABLE)) == pytest.approx(
        (sse, baseline_sse)
    )


def test_prep_time_model_beats_median_baseline(lake, staging):
    result_pdf = orders.predict_prep_time(lake, staging, CUTOFF_DATE).toPandas()
    actual = result_pdf.kpt_duration_minutes.astype(float)
    mae = (result_pdf.predicted_minutes - actual).abs().mean()
    holdout_df = staging.where(
        f"kpt_duration_minutes > 0 AND date(order_placed_at) >= '{CUTOFF_DATE}'"
    )
    assert len(result_pdf) == holdout_df.count()
    assert mae <= 0.75 * (actual - actual.median()).abs().mean()
    assert get_quality_metrics(lake, "prep_time").mean_absolute_error == pytest.approx(
        mae
    )


def test_wait_risk_meets_auc_threshold_and_is_calibrated(lake, staging):
    result_pdf = orders.predict_high_rider_wait(lake, staging, CUTOFF_DATE).toPandas()
    auc = roc_auc(result_pdf, "risk", "high_wait")
    assert auc >= 0.72
    assert abs(result_pdf.risk.mean() - result_pdf.high_wait.mean()) <= 0.05
    assert get_quality_metrics(lake, "high_rider_wait").roc_auc == pytest.approx(
        auc, abs=1e-3
    )


def test_returning_customers_rank_above_churned_customers(lake, staging, sample_dir):
    result_df = retention.predict_customer_return(lake, staging, CUTOFF_DATE)
    assert roc_auc(result_df.toPandas(), "return_probability", "came_back") >= 0.68
    history_sql = f"""
        SELECT customer_id, count(DISTINCT age) FILTER (age > 0), min(age) FILTER (age > 0),
               bool_or(age BETWEEN -27 AND 0)
        FROM (SELECT *, DATE '{CUTOFF_DATE}' - order_placed_at::DATE AS age {KNOWN_CUSTOMERS_SQL})
        GROUP BY 1 HAVING max(age) > 0 ORDER BY 1"""
    expected = connect_duckdb(sample_dir).execute(history_sql).fetchall()
    assert collect_rows(result_df.drop("return_probability")) == expected


@pytest.mark.parametrize(
    ("predict", "output"),
    [
        (forecast.forecast_hourly_demand, "forecast_orders"),
        (orders.predict_prep_time, "predicted_minutes"),
        (orders.predict_high_rider_wait, "risk"),
        (retention.predict_customer_return, "return_probability"),
    ],
)
def test_predictions_are_finite_and_free_of_holdout_leakage(
    spark, awkward_dir, predict, output
):
    staging_df = read_table(spark, awkward_dir, "stg_orders")
    is_holdout = f"date(order_placed_at) >= '{CUTOFF_DATE}'"
    if predict.__module__ == orders.__name__:
        duration_cols = ("kpt_duration_minutes", "rider_wait_time_minutes")
        altered_df = staging_df.withColumns(
            {col: expr(f"{col} * if({is_holdout}, 3, 1)") for col in duration_cols}
        )
    else:
        altered_df = staging_df.where(f"NOT {is_holdout}")
    predictions, altered_predictions = (
        collect_values(predict(Lake.scratch(spark), df, CUTOFF_DATE), output)
        for df in (staging_df, altered_df)
    )
    assert predictions and all(
        math.isfinite(value) and value >= 0 for value in predictions
    )
    assert predictions == pytest.approx(altered_predictions)


@pytest.mark.parametrize("history", [0, 3], ids=["no history", "unvarying history"])
@pytest.mark.parametrize(
    "model", [orders.PREP_TIME, orders.HIGH_WAIT], ids=lambda m: m.name
)
def test_saved_model_scores_unseen_restaurants_and_null_inputs(
    spark, lake, model, history
):
    training_row = {
        "kpt_duration_minutes": Decimal(2),
        "rider_wait_time_minutes": Decimal(20),
    }
    model.train(lake, create_staged_df(spark, *[training_row] * history))
    scoring_df = create_staged_df(
        spark, {"restaurant_id": "new"}, {"restaurant_id": None}, {}
    )
    predictions = collect_values(
        model.score(Lake(spark, lake.root), scoring_df), "prediction"
    )
    assert len(predictions) == 3 and all(0 <= value <= 1 for value in predictions)


@pytest.mark.parametrize("seed", [1, 7])
def test_segments_are_compact_and_converged(lake, staging, seed):
    result_pdf = segments.segment_customers(lake, staging, seed=seed).toPandas()
    features = np.c_[
        np.log(result_pdf.total_orders),
        np.log1p(result_pdf.avg_total),
        result_pdf.idle_days,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.95
    assert ((features - centroids[result_pdf.segment]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()
    stored_centroids = [
        centroid
        for _, centroid in collect_rows(
            lake.report(segments.SEGMENTS_TABLE).read("centres")
        )
    ]
    assert np.allclose(stored_centroids, centroids, atol=0.05)


def test_identical_customers_share_a_segment(spark, lake):
    staging_df = create_staged_df(
        spark, {}, {"customer_id": "C2"}, {"customer_id": " "}, {"total": Decimal(-1)}
    )
    result_df = segments.segment_customers(lake, staging_df)
    assert collect_rows(result_df) == [("C1", 1, 10, 0, 0), ("C2", 1, 10, 0, 0)]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_recommendations_are_complete_and_exclude_seen_restaurants(
    spark, lake, request, data
):
    data_dir = request.getfixturevalue(data)
    interactions_sql = f"""SELECT DISTINCT order_placed_at < '{CUTOFF_DATE}', customer_id, restaurant_id
        {KNOWN_CUSTOMERS_SQL} AND trim(restaurant_id, ' ') <> ''"""
    training = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for is_training, customer, restaurant in (
        connect_duckdb(data_dir).execute(interactions_sql).fetchall()
    ):
        (training if is_training else holdout)[customer].add(restaurant)
    popularity = Counter(
        restaurant for seen in training.values() for restaurant in seen
    )

    staging_df = read_table(spark, data_dir, "stg_orders")
    result_df = recommend.recommend_restaurants(lake, staging_df, CUTOFF_DATE)
    for customer, rank, restaurant in collect_rows(result_df):
        recommendations[customer].append(restaurant)
        assert rank == len(set(recommendations[customer]))
    assert set(recommendations) <= set(training)

    hits = []
    for customer, seen in training.items():
        candidates = [
            candidate
            for candidate, _ in popularity.most_common()
            if candidate not in seen
        ]
        assert len(recommendations[customer]) == min(5, len(candidates))
        assert set(recommendations[customer]) <= set(candidates)
        if relevant := holdout[customer].intersection(candidates):
            rankings = (recommendations[customer], candidates[:5])
            hits.append([not relevant.isdisjoint(ranking) for ranking in rankings])
    hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    metrics = get_quality_metrics(lake, recommend.RECOMMENDATIONS_TABLE)
    assert (metrics.customers, metrics.hit_rate) == (len(hits), pytest.approx(hit_rate))
    if len(hits) >= 200:
        assert hit_rate >= 1.5 * baseline_hit_rate
        assert metrics.baseline_hit_rate == pytest.approx(baseline_hit_rate, abs=0.02)


def test_themes_and_rating_impact_on_synthetic_reviews(spark):
    reviews = [
        ("The soup was COLD. Cold soup; the soup was cold!", 1),
        ("soup is cold, friendly rider", 3),
        ("A friendly rider", 5),
        ("Friendly rider", 9),
        ("Zebra", 5),
        (None, 4),
    ]
    rows = ({"review": review, "rating": Decimal(rating)} for review, rating in reviews)
    result_df = themes.review_themes(
        order_facts(create_staged_df(spark, *rows)), min_mentions=2
    )
    assert collect_rows(result_df.drop("restaurant_id")) == [
        ("cold soup", 2, 2, 3.6, pytest.approx(3.6 - 14 / 3), 1),
        ("friendly rider", 3, 4, 3.6, pytest.approx(3.6 - 10 / 3), 2),
    ]


def test_full_theme_phrases_are_recovered_from_varied_wording(spark):
    variants_by_theme = {
        ("The food was fresh", 5): [
            "Really fresh food!",
            "food is FRESH 😋",
            "Fresh food for two",
        ],
        ("The food wasn't fresh", 1): [
            "food wasn’t fresh",
            "Tbh food wasnt fresh",
            "Not fresh food",
        ],
        ("Waited far too long at the door", 2): ["We waited at our door far too long"],
        ("Small portions", 3): [
            "I found the portion small but never mind",
            "Hm - portions so small",
        ],
    }
    rows = (
        {"review": review, "rating": Decimal(rating)}
        for (canonical, rating), variants in variants_by_theme.items()
        for review in [canonical, canonical, *variants]
    )
    result_df = themes.review_themes(order_facts(create_staged_df(spark, *rows)))
    assert collect_rows(
        result_df.selectExpr("theme", "mentions", "rating_impact > 0")
    ) == [
        ("small portions", 4, True),
        ("the food was fresh", 5, True),
        ("the food wasn't fresh", 5, False),
        ("waited far too long at the door", 3, False),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_hourly_demand,
        queries.predict_prep_time,
        queries.predict_high_rider_wait,
        queries.predict_customer_return,
        queries.recommend_restaurants,
        queries.customer_segments,
        queries.review_themes,
        queries.app_review_themes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
