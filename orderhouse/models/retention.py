"""Predict which customers will order again soon."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from orderhouse.models.evaluation import evaluate_probabilities, report_metrics
from orderhouse.models.linear import LinearModel
from orderhouse.operators.customers import get_customer_orders
from orderhouse.session import materialize
from orderhouse.sources.lake import Lake

CUSTOMER_RETURN_TABLE = "customer_return"

_FEATURES = {
    "log_order_days": "ln(order_days)",
    "log_recent_days": "log1p(recent_days)",
    "log_idle_days": "ln(idle_days)",
    "log_known_days": "ln(known_days)",
    "log_missed_orders": "log1p(idle_days * order_days / known_days)",
}


def predict_customer_return(
    lake: Lake, staging: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Predict each existing customer's reorder probability within the horizon after ``cutoff``.

    The model is trained with the cutoff shifted back by one horizon, so neither its features nor
    its labels leak data from after ``cutoff``.
    """
    store = lake.report(CUSTOMER_RETURN_TABLE)
    horizon = timedelta(horizon_days)
    order_dates = materialize(
        get_customer_orders(staging).select("customer_id", "order_date").distinct()
    )

    train_df = _build_customer_histories(order_dates, cutoff - horizon, horizon)
    train_df = train_df.withColumn("label", col("came_back").cast("double"))
    fitted_model = LinearModel.fit(train_df, list(_FEATURES), logistic=True)
    model = LinearModel.from_table(
        store.save("weights", fitted_model.to_table(lake.spark))
    )

    scored_df = _build_customer_histories(order_dates, cutoff, horizon).select(
        "customer_id",
        "order_days",
        "idle_days",
        "came_back",
        model.prediction().alias("return_probability"),
    )
    predictions = store.save("predictions", scored_df)
    report_metrics(
        store, evaluate_probabilities(predictions, "return_probability", "came_back")
    )
    return predictions


def _build_customer_histories(
    order_dates: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build customer features as of ``cutoff`` and a label for reordering within ``horizon``."""
    return (
        order_dates.filter(col("order_date") < cutoff + horizon)
        .withColumn("age", datediff(lit(cutoff), "order_date"))
        .groupBy("customer_id")
        .agg(
            F.expr("count_if(age > 0) AS order_days"),
            F.expr(f"count_if(age BETWEEN 1 AND {horizon.days}) AS recent_days"),
            F.expr("min(if(age > 0, age, NULL)) AS idle_days"),
            F.expr("max(age) AS known_days"),
            F.expr("min(age) <= 0 AS came_back"),
        )
        .filter("order_days > 0")
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in _FEATURES.items()))
    )
