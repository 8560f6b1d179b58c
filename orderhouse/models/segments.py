"""Segment customers by order frequency, average order value and recency."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, floor, lit, unix_date

from orderhouse.functions.measures import mean
from orderhouse.operators.customers import get_customer_orders
from orderhouse.session import materialize, single_row_df, run_concurrently
from orderhouse.sources.lake import Lake

SEGMENTS_TABLE = "customer_segments"

# -last_day differs from idle days only by a constant offset, which standardization removes.
_FEATURES = {
    "frequency": "ln(total_orders)",
    "basket": "log1p(avg_total)",
    "idle": "double(-last_day)",
}
# Grid cells per standard deviation, used to bin customers before clustering.
_CELLS_PER_UNIT = 20
# A single k-means run can converge to a poor local optimum, e.g. a centroid for a few outliers.
_KMEANS_RUNS = 3


def segment_customers(
    lake: Lake, staging: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster customers with k-means and publish the scaler, centroids and segment assignments."""
    store = lake.report(SEGMENTS_TABLE)
    snapshot = store.snapshot()
    customers = materialize(
        get_customer_orders(staging)
        .filter("total >= 0")
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            mean("total").alias("avg_total"),
            F.max(unix_date("order_date")).alias("last_day"),
        )
    )
    stored_scaler = store.write_as("scaling", _fit_scaler(customers))
    scaler_params = stored_scaler.read().first()
    points = customers.withColumn("point", _scale_features(scaler_params))

    has_variance = any(scaler_params[f"{feature}_factor"] for feature in _FEATURES)
    centroids = (
        _fit_best_centroids(points, num_segments, seed)
        if has_variance
        else [[0.0] * len(_FEATURES)]
    )
    assignments = points.select(
        "customer_id",
        "total_orders",
        "avg_total",
        (lit(scaler_params.last_day) - col("last_day")).alias("idle_days"),
        _find_nearest_centroid(centroids).alias("segment"),
    )
    centroids_df = single_row_df(lake.spark, centres=centroids).selectExpr(
        "posexplode(centres) AS (segment, centre)"
    )
    stored_centroids, stored_segments = run_concurrently(
        lake.spark,
        lambda: store.write_as("centres", centroids_df),
        lambda: store.write_as("segments", assignments),
    )
    snapshot.publish(stored_scaler, stored_centroids, stored_segments)
    return stored_segments.read()


def _fit_best_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Return the lowest-cost run's centroids, fitted on weighted grid cells, not every customer."""
    cell_keys = [
        floor(col("point")[axis] * _CELLS_PER_UNIT) for axis in range(len(_FEATURES))
    ]
    cell_mean = array(*(avg(col("point")[axis]) for axis in range(len(_FEATURES))))
    cells = points.groupBy(*cell_keys).agg(
        cell_mean.alias("mean"), count("*").alias("customers")
    )
    cells = materialize(
        cells.select(array_to_vector("mean").alias("features"), "customers")
    )
    estimators = (
        KMeans(
            k=num_segments, seed=seed + run, maxIter=50, tol=0.01, weightCol="customers"
        )
        for run in range(_KMEANS_RUNS)
    )
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, cells) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _fit_scaler(customers: DataFrame) -> DataFrame:
    """Compute each feature's mean and unit-variance scale factor (0 for a constant feature)."""
    agg_exprs = ["max(last_day) AS last_day"]
    for feature, expr in _FEATURES.items():
        factor = f"if(min({expr}) < max({expr}), 1 / stddev_pop({expr}), 0)"
        agg_exprs += [f"avg({expr}) AS {feature}_mean", f"{factor} AS {feature}_factor"]
    return customers.selectExpr(*agg_exprs)


def _scale_features(scaler_params: Row) -> Column:
    return array(
        *(
            (F.expr(expr) - scaler_params[f"{feature}_mean"])
            * scaler_params[f"{feature}_factor"]
            for feature, expr in _FEATURES.items()
        )
    )


def _find_nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = ", ".join(
        " + ".join(
            f"pow(point[{axis}] - ({coord!r}D), 2)"
            for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
    )
