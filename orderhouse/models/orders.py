"""Predict preparation time and rider wait risk at the time an order is placed.

Both models use only the restaurant, delivery partner, hour and basket size. The first three use
smoothed target encoding. The encodings are stored as tables and joined, so the number of
restaurants is not limited by a single machine's memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    log,
    percentile_approx,
    try_divide,
)

from orderhouse.functions.clock import start_of_day
from orderhouse.functions.measures import HIGH_WAIT_MINUTES
from orderhouse.functions.text import extract_item_quantities
from orderhouse.models.evaluation import evaluate_probabilities, report_metrics
from orderhouse.models.linear import LinearModel
from orderhouse.operators.skew import HotKeys, join_dimension
from orderhouse.session import materialize, run_concurrently
from orderhouse.sources.lake import Lake
from orderhouse.sources.store import TableFiles

_CATEGORICAL_COLUMNS = ("restaurant_id", "delivery", "order_hour")
_FEATURES = (
    *(f"{category}_effect" for category in _CATEGORICAL_COLUMNS),
    "units",
    "log_units",
)
_ORDER_COLUMNS = ("order_id", "restaurant_id", "order_placed_at", "load_date")

# Cap on basket size: larger orders are cooked in bulk, so extra units add little time.
_BULK_UNITS = 20
# Default basket size when an order's items cannot be parsed.
_TYPICAL_UNITS = 2


@dataclass(frozen=True)
class OrderModelSpec:
    """A model definition: ``label`` is a SQL expression, and ``known`` filters to labelled rows.

    ``smoothing`` is the pseudo-count that shrinks each category's mean towards the global mean.
    """

    name: str
    known: str
    label: str
    logistic: bool
    smoothing: float

    def train(self, lake: Lake, orders: DataFrame) -> None:
        """Train on staged ``orders`` and publish the weights and category effects together."""
        store = lake.report(self.name)
        snapshot = store.snapshot()
        train_df = _with_base_features(orders.filter(self.known))
        train_df = materialize(
            train_df.selectExpr(
                *_CATEGORICAL_COLUMNS, "units", "log_units", f"{self.label} AS label"
            )
        )
        global_mean = train_df.agg(avg("label")).first()[0] or 0.0

        def write_effects(category: str) -> TableFiles:
            smoothed_mean = (F.sum("label") + self.smoothing * global_mean) / (
                count("*") + self.smoothing
            )
            effect = self._link(smoothed_mean) - self._link(lit(global_mean))
            effects_df = train_df.groupBy(category).agg(
                effect.alias(f"{category}_effect")
            )
            return store.write_as(f"{category}_effects", effects_df)

        effects = run_concurrently(
            lake.spark, *(partial(write_effects, c) for c in _CATEGORICAL_COLUMNS)
        )
        model = LinearModel.fit(
            _with_category_effects(train_df, effects), _FEATURES, self.logistic
        )
        snapshot.publish(
            *effects, store.write_as("weights", model.to_table(lake.spark))
        )

    def score(self, lake: Lake, orders: DataFrame) -> DataFrame:
        """Add the stored model's ``prediction``. Unseen or missing inputs default to average."""
        tables = lake.report(self.name).snapshot().tables
        model = LinearModel.from_table(tables["weights"].read())
        effects = [tables[f"{category}_effects"] for category in _CATEGORICAL_COLUMNS]
        features_df = _with_category_effects(_with_base_features(orders), effects)
        return features_df.select(
            *orders.columns, model.prediction().alias("prediction")
        )

    def _link(self, mean: Column) -> Column:
        return log(try_divide(mean, 1 - mean)) if self.logistic else mean


PREP_TIME = OrderModelSpec(
    "prep_time",
    known="kpt_duration_minutes > 0",
    label="ln(kpt_duration_minutes)",
    logistic=False,
    smoothing=1,
)
HIGH_WAIT = OrderModelSpec(
    "high_rider_wait",
    known="rider_wait_time_minutes IS NOT NULL",
    label=f"double(rider_wait_time_minutes > {HIGH_WAIT_MINUTES})",
    logistic=True,
    smoothing=12,
)


def predict_prep_time(lake: Lake, staging: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before ``cutoff`` and predict preparation times for later orders.

    The label is log-transformed, so the model estimates the median and is robust to kitchen delays.
    """
    train_df, test_df = _train_test_split(staging.filter(PREP_TIME.known), cutoff)
    PREP_TIME.train(lake, train_df)
    scored_df = PREP_TIME.score(lake, test_df).selectExpr(
        *_ORDER_COLUMNS, "kpt_duration_minutes", "exp(prediction) AS predicted_minutes"
    )
    store = lake.report(PREP_TIME.name)
    predictions = store.save("predictions", scored_df)

    median = train_df.agg(percentile_approx("kpt_duration_minutes", 0.5)).scalar()
    metrics = predictions.withColumn("baseline", median).selectExpr(
        "count(*) AS scored_rows",
        "avg(abs(predicted_minutes - kpt_duration_minutes)) AS mean_absolute_error",
        "avg(abs(double(baseline - kpt_duration_minutes))) AS baseline_error",
    )
    report_metrics(store, metrics)
    return predictions


def predict_high_rider_wait(lake: Lake, staging: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before ``cutoff`` and predict high rider wait risk for later orders."""
    train_df, test_df = _train_test_split(staging.filter(HIGH_WAIT.known), cutoff)
    HIGH_WAIT.train(lake, train_df)
    scored_df = HIGH_WAIT.score(lake, test_df).selectExpr(
        *_ORDER_COLUMNS,
        f"boolean({HIGH_WAIT.label}) AS high_wait",
        "prediction AS risk",
    )
    store = lake.report(HIGH_WAIT.name)
    predictions = store.save("predictions", scored_df)
    report_metrics(store, evaluate_probabilities(predictions, "risk", "high_wait"))
    return predictions


def _train_test_split(staging: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("order_placed_at") < start_of_day(cutoff)
    return staging.filter(is_before_cutoff), staging.filter(~is_before_cutoff)


def _with_base_features(orders: DataFrame) -> DataFrame:
    total_quantity_sql = (
        "aggregate(quantities, 0L, (units, quantity) -> units + quantity)"
    )
    units_sql = f"least(if(listed > 0, listed, {_TYPICAL_UNITS}), {_BULK_UNITS})"
    return (
        orders.withColumn("quantities", extract_item_quantities("items_in_order"))
        .selectExpr(
            "*",
            f"{total_quantity_sql} AS listed",
            "hour(order_placed_at) AS order_hour",
        )
        .selectExpr(
            "*", f"double({units_sql}) AS units", f"ln({units_sql}) AS log_units"
        )
    )


def _with_category_effects(orders: DataFrame, effects: list[TableFiles]) -> DataFrame:
    features_df = orders
    for category, table in zip(_CATEGORICAL_COLUMNS, effects):
        features_df = join_dimension(
            features_df, table.read(), category, "left", HotKeys(orders, category)
        )
    return features_df.fillna(
        0.0, [f"{category}_effect" for category in _CATEGORICAL_COLUMNS]
    )
