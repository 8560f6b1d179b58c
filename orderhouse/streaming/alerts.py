"""Sessionize orders with high rider waits into episodes per restaurant, and flag sustained ones.

Spark's session windows need a watermark and would drop late orders, so the episodes are merged in
stored tables instead. Time is bucketed into slots the size of the maximum gap: all rows in a slot
belong to one episode, and an episode covers a contiguous range of slots. Episodes can therefore be
merged from a few spans per restaurant and matched to their orders with an equi-join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    sequence,
    to_date,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    TimestampNTZType,
)

from orderhouse.functions.clock import start_of_day, time_slot
from orderhouse.functions.measures import HIGH_WAIT_MINUTES
from orderhouse.functions.text import all_non_blank
from orderhouse.operators.demand import filter_timestamped_orders
from orderhouse.operators.loads import distinct_dates
from orderhouse.operators.skew import join_aggregate
from orderhouse.schema import MEASURE, struct_of
from orderhouse.session import materialize
from orderhouse.sources.lake import Lake
from orderhouse.sources.store import Snapshot, Table, TableFiles
from orderhouse.streaming.sink import start_stream

WAIT_ALERTS = "wait_alerts"
MAX_GAP_MINUTES = 30
ALERT_ORDERS = 3

HIGH_WAIT_ORDERS = Table(
    "slow_orders",
    struct_of(
        restaurant_id=StringType(),
        order_id=StringType(),
        order_placed_at=TimestampNTZType(),
        wait=MEASURE,
        week=DateType(),
    ),
    partition_by="week",
)
EPISODES = Table(
    "episodes",
    struct_of(
        restaurant_id=StringType(),
        first_order_at=TimestampNTZType(),
        last_order_at=TimestampNTZType(),
        slow_orders=LongType(),
        max_wait=MEASURE,
        alert=BooleanType(),
        week=DateType(),
    ),
    partition_by="week",
)

_MAX_GAP = f"INTERVAL {MAX_GAP_MINUTES} MINUTE"
_SPAN_COLUMNS = ("restaurant_id", "first_order_at", "last_order_at")
_TIME_BUCKET_KEYS = ["restaurant_id", "slot"]


def stream_wait_alerts(
    lake: Lake, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the episodes. A late order can extend an episode or merge two."""
    high_wait_orders = (
        filter_timestamped_orders(staged)
        .withColumnRenamed("rider_wait_time_minutes", "wait")
        .filter(
            all_non_blank("restaurant_id", "order_id")
            & (col("wait") > HIGH_WAIT_MINUTES)
        )
        .withColumn("week", _week_start("order_placed_at"))
        .select(*HIGH_WAIT_ORDERS.schema.names)
    )
    store = lake.report(WAIT_ALERTS)
    store.create(HIGH_WAIT_ORDERS, EPISODES)
    return start_stream(WAIT_ALERTS, high_wait_orders, store, _process_batch, interval)


def wait_episodes(lake: Lake) -> DataFrame:
    """Read the episodes maintained by ``stream_wait_alerts``."""
    return lake.report(WAIT_ALERTS).read(EPISODES.name).drop("week")


def _process_batch(snapshot: Snapshot, batch: DataFrame) -> list[TableFiles]:
    batch_files = snapshot.store.write(HIGH_WAIT_ORDERS, batch.distinct())
    if not batch_files.folders:
        return []
    order_files = snapshot[HIGH_WAIT_ORDERS] + batch_files
    episode_files = snapshot[EPISODES]
    may_merge = col("last_order_at") >= start_of_day(min(batch_files.dates)) - expr(
        _MAX_GAP
    )
    changed_spans = _changed_spans(
        episode_files.read().filter(may_merge), batch_files.read()
    )
    slot_range = sequence(_time_bucket("first_order_at"), _time_bucket("last_order_at"))
    affected_slots = materialize(changed_spans.withColumn("slot", explode(slot_range)))
    weeks = _weeks_in_spans(
        affected_slots.filter(col("slot") == _time_bucket("first_order_at"))
    )

    recomputed = (
        order_files.only(weeks)
        .read()
        .withColumn("slot", _time_bucket("order_placed_at"))
        .join(affected_slots, _TIME_BUCKET_KEYS)
        .groupBy(*_SPAN_COLUMNS)
        .agg(
            count_distinct("order_id").alias("slow_orders"),
            F.max("wait").alias("max_wait"),
        )
        .withColumn("alert", col("slow_orders") >= ALERT_ORDERS)
        .withColumn("week", _week_start("first_order_at"))
    )
    existing = (
        episode_files.only(weeks)
        .read()
        .withColumn("slot", _time_bucket("first_order_at"))
    )
    unchanged = existing.join(affected_slots, _TIME_BUCKET_KEYS, "left_anti").drop(
        "slot"
    )
    rewritten_files = snapshot.store.write(EPISODES, recomputed.unionByName(unchanged))
    return [order_files, episode_files.without(weeks) + rewritten_files]


def _changed_spans(episodes: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Return the start and end of each episode that contains a new order."""
    new_spans = new_orders.groupBy(
        "restaurant_id", _time_bucket("order_placed_at")
    ).agg(
        F.min("order_placed_at").alias("first_order_at"),
        F.max("order_placed_at").alias("last_order_at"),
    )
    restaurants = new_orders.select("restaurant_id").distinct()
    existing_spans = join_aggregate(
        episodes, restaurants, ["restaurant_id"], "left_semi"
    )
    spans = new_spans.selectExpr(*_SPAN_COLUMNS, "true AS is_new").unionByName(
        existing_spans.selectExpr(*_SPAN_COLUMNS, "false AS is_new")
    )
    window = Window.partitionBy("restaurant_id").orderBy(
        "first_order_at", "last_order_at"
    )
    max_prior_end = F.max("last_order_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    after_gap = col("first_order_at") > max_prior_end + expr(_MAX_GAP)
    return (
        spans.withColumn("after_gap", after_gap)
        .withColumn("episode", count_if("after_gap").over(window))
        .groupBy("restaurant_id", "episode")
        .agg(
            F.min("first_order_at").alias("first_order_at"),
            F.max("last_order_at").alias("last_order_at"),
            bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
        .select(*_SPAN_COLUMNS)
    )


def _weeks_in_spans(spans: DataFrame) -> set[date]:
    one_week = expr("INTERVAL 7 DAY")
    week_range = sequence(
        _week_start("first_order_at"), _week_start("last_order_at"), one_week
    )
    return distinct_dates(spans.select(explode(week_range).alias("week")), "week")


def _time_bucket(time_column: str) -> Column:
    return time_slot(time_column, MAX_GAP_MINUTES)


def _week_start(time_column: str) -> Column:
    return trunc(to_date(time_column), "week")
