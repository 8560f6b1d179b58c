"""Reports maintained incrementally from a stream of staged rows.

Orders can arrive weeks late and must still be counted, so these streams use no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct, trunc, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from orderhouse.functions.text import all_non_blank
from orderhouse.operators.demand import filter_timestamped_orders
from orderhouse.operators.marts import mart_delivery_sla
from orderhouse.operators.skew import join_aggregate
from orderhouse.operators.versions import (
    CURRENT_ORDER_COLUMNS,
    VERSION_ORDER,
    get_latest_versions,
)
from orderhouse.operators.warehouse import order_facts
from orderhouse.sources.lake import Lake
from orderhouse.sources.store import Snapshot, Table, TableFiles
from orderhouse.streaming.sink import start_stream, upsert

DELIVERY_SLA = "delivery_sla"
DEMAND_WINDOWS = "demand_windows"
CURRENT_ORDERS = "current_orders"


def stream_delivery_sla(
    lake: Lake, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the delivery SLA mart, with one state row per date, hour and partner."""
    keys = ["order_date", "order_hour", "delivery_partner"]
    sla_metrics = mart_delivery_sla(order_facts(staged))
    sla_metrics = sla_metrics.withColumn("month", trunc("order_date", "month"))
    table = Table(DELIVERY_SLA, sla_metrics.schema, partition_by="month")

    def merge_by_key(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return join_aggregate(
            existing, updates.select(*keys), keys, "left_anti"
        ).unionByName(updates)

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> list[TableFiles]:
        return [upsert(snapshot[table], batch, merge_by_key)]

    store = lake.report(DELIVERY_SLA)
    store.create(table)
    return start_stream(DELIVERY_SLA, sla_metrics, store, process_batch, interval)


def delivery_sla(lake: Lake) -> DataFrame:
    """Read the report maintained by ``stream_delivery_sla``."""
    return lake.report(DELIVERY_SLA).read(DELIVERY_SLA).drop("month")


def stream_demand_windows(
    lake: Lake, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain deduplicated order counts per city over one-hour sliding windows.

    An order is new if all its occurrences share one batch timestamp. Unlike ``dropDuplicates``,
    this aggregation combines duplicates before the shuffle, so a hot key does not cause task skew.
    """
    keys = ["order_id", "city", "order_placed_at"]
    new_orders = (
        filter_timestamped_orders(staged)
        .filter(all_non_blank("order_id"))
        .select(*keys, current_timestamp().alias("batch_time"))
        .groupBy(*keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select("city", "order_placed_at")
    )
    table = Table(
        DEMAND_WINDOWS, _window_counts(new_orders).schema, partition_by="month"
    )

    def merge_counts(existing: DataFrame, increments: DataFrame) -> DataFrame:
        windows = existing.unionByName(increments).groupBy(
            "city", "window_start", "window_end", "month"
        )
        return windows.agg(F.sum("total_orders").alias("total_orders"))

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> list[TableFiles]:
        return [upsert(snapshot[table], _window_counts(batch), merge_counts)]

    store = lake.report(DEMAND_WINDOWS)
    store.create(table)
    return start_stream(
        DEMAND_WINDOWS, new_orders, store, process_batch, interval, large_state=True
    )


def demand_windows(lake: Lake) -> DataFrame:
    """Read the counts maintained by ``stream_demand_windows``."""
    return lake.report(DEMAND_WINDOWS).read(DEMAND_WINDOWS).drop("month")


def stream_latest_orders(
    lake: Lake, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest version of each order, even when versions arrive out of order.

    The streaming state tracks the latest version of each order, so a batch appends only the
    changed orders without reading the table. Readers select the latest row per order, and
    ``compact_current_orders`` removes the superseded rows.
    """
    # Break ties between equal versions by earliest arrival, so a duplicate emits no change.
    now = unix_micros(current_timestamp())
    changed_orders = (
        staged.filter(all_non_blank("order_id"))
        .select(
            "order_id",
            struct(*VERSION_ORDER, (-now).alias("earliness")).alias("version"),
        )
        .groupBy("order_id")
        .agg(
            F.max("version").alias("newest"),
            F.min("version.earliness").alias("of_this_batch"),
        )
        .filter("newest.earliness = of_this_batch")
        .select("order_id", *(f"newest.{name}" for name in VERSION_ORDER))
    )
    table = Table(CURRENT_ORDERS, _add_week(changed_orders).schema, partition_by="week")
    store = lake.report(CURRENT_ORDERS)

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> list[TableFiles]:
        return [snapshot[table] + store.write(table, _add_week(batch))]

    store.create(table)
    return start_stream(
        "changed_orders",
        changed_orders,
        store,
        process_batch,
        interval,
        large_state=True,
    )


def current_orders(lake: Lake) -> DataFrame:
    """Read the latest order versions from the table maintained by ``stream_latest_orders``."""
    versions = lake.report(CURRENT_ORDERS).read(CURRENT_ORDERS)
    return get_latest_versions(versions).select(*CURRENT_ORDER_COLUMNS)


def compact_current_orders(lake: Lake) -> None:
    """Rewrite the current orders table, if it exists, to remove superseded versions."""
    snapshot = lake.report(CURRENT_ORDERS).snapshot()
    if files := snapshot.tables.get(CURRENT_ORDERS):
        snapshot.publish(
            files.store.write(files.table, _add_week(get_latest_versions(files.read())))
        )


def _add_week(versions: DataFrame) -> DataFrame:
    return versions.withColumn("week", trunc("load_date", "week"))


def _window_counts(orders: DataFrame) -> DataFrame:
    sliding_window = window("order_placed_at", "60 minutes", "15 minutes")
    counts = orders.groupBy("city", sliding_window).count()
    return counts.selectExpr(
        "city",
        "window.start AS window_start",
        "window.end AS window_end",
        "count AS total_orders",
        "trunc(date(window.start), 'month') AS month",
    )
