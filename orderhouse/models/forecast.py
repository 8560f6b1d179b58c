"""Forecast hourly order volume for each city."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
)

from orderhouse.functions.clock import start_of_day
from orderhouse.functions.text import all_non_blank
from orderhouse.models.evaluation import report_metrics
from orderhouse.operators.warehouse import add_date_and_hour
from orderhouse.session import materialize
from orderhouse.sources.lake import Lake

FORECAST_TABLE = "hourly_forecast"

# Half-life of the exponential decay applied to historical orders.
_HALF_LIFE_DAYS = 28
# Pseudo-count of orders used to smooth each city's hourly profile towards the global profile.
_CURVE_SMOOTHING = 500


def forecast_hourly_demand(
    lake: Lake, staging: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast hourly demand from ``cutoff`` onwards using earlier orders, and save the result.

    The forecast is the product of the city's recent level, a weekday factor and its hourly profile.
    Its error is stored alongside that of a constant hourly baseline.
    """
    end_date = cutoff + timedelta(horizon_days)
    hourly_orders = materialize(
        add_date_and_hour(
            staging.filter(col("order_placed_at") < start_of_day(end_date))
        )
        .filter(all_non_blank("city"))
        .groupBy("city", "order_date", "order_hour")
        .agg(count("*").alias("orders"))
    )
    history = (
        hourly_orders.withColumn("age", datediff(lit(cutoff), "order_date"))
        .filter("age > 0")
        .withColumn("weighted", expr(f"orders * pow(0.5, age / {_HALF_LIFE_DAYS})"))
    )
    history_days, weekday_factors, global_profile = _fit_global_seasonality(
        history, cutoff
    )

    city_profile_sql = ", ".join(
        f"sum(if(order_hour = {hour}, weighted, 0))" for hour in range(24)
    )
    city_stats = history.groupBy("city").agg(
        F.sum("weighted").alias("level"),
        expr(f"array({city_profile_sql}) AS own_curve"),
        (F.sum("orders") / (24 * history_days)).alias("baseline_orders"),
    )
    smoothed_orders = get("own_curve", "order_hour") + _CURVE_SMOOTHING * col(
        "common_share"
    )
    hour_share = smoothed_orders / (col("level") + _CURVE_SMOOTHING)
    forecast = (
        city_stats.withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("order_date", date_add(lit(cutoff), "ahead"))
        .withColumn("factor", get(lit(weekday_factors), F.weekday("order_date")))
        .select(
            "*", posexplode(lit(global_profile)).alias("order_hour", "common_share")
        )
        .withColumn("forecast_orders", col("level") * col("factor") * hour_share)
        .join(hourly_orders, ["city", "order_date", "order_hour"], "left")
        .selectExpr(
            "city",
            "order_date",
            "order_hour",
            "coalesce(orders, 0) AS actual_orders",
            "forecast_orders",
            "baseline_orders",
        )
    )
    store = lake.report(FORECAST_TABLE)
    saved_forecast = store.save("forecast", forecast)
    metrics = saved_forecast.selectExpr(
        "sum(pow(forecast_orders - actual_orders, 2)) AS squared_error",
        "sum(pow(baseline_orders - actual_orders, 2)) AS baseline_error",
    )
    report_metrics(store, metrics)
    return saved_forecast.drop("baseline_orders")


def _fit_global_seasonality(
    history: DataFrame, cutoff: date
) -> tuple[int, list[float], list[float]]:
    """Return the days of history, weekday factors (orders per unit of level) and hourly shares."""
    weekly_profile = np.zeros((7, 24))
    history_days = 1
    grouped = history.groupBy(F.weekday("order_date"), "order_hour")
    for weekday, hour, weighted_orders, age in grouped.agg(
        F.sum("weighted"), F.max("age")
    ).collect():
        weekly_profile[weekday, hour] = weighted_orders
        history_days = max(history_days, age)
    weekly_profile /= weekly_profile.sum() or 1

    ages = np.arange(1, history_days + 1)
    day_weights = np.bincount(
        (cutoff.weekday() - ages) % 7, 0.5 ** (ages / _HALF_LIFE_DAYS), minlength=7
    )
    default_factors = np.full(7, 1 / day_weights.sum())
    weekday_factors = np.divide(
        weekly_profile.sum(axis=1),
        day_weights,
        out=default_factors,
        where=day_weights > 0,
    )
    return history_days, weekday_factors.tolist(), weekly_profile.sum(axis=0).tolist()
