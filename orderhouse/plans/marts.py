"""Publish the marts as catalog views, and incrementally refresh a materialized daily report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from orderhouse.functions.measures import HIGH_WAIT_MINUTES, money_sum
from orderhouse.operators.marts import MART_SQL, flag_delivery
from orderhouse.operators.skew import join_aggregate
from orderhouse.operators.warehouse import order_facts
from orderhouse.plans.layers import create_layers
from orderhouse.sources import catalog
from orderhouse.sources.lake import FACTS, RESTAURANTS, STAGED_ORDERS, Lake
from orderhouse.sources.store import Table


def publish_marts(lake: Lake) -> None:
    """Create or update the four mart views. They always reflect the published warehouse."""
    create_layers(lake)
    warehouse_schema = lake.catalog_schema("warehouse")
    for name, template in MART_SQL.items():
        query = template.format(
            facts=f"{warehouse_schema}.{FACTS.name}",
            restaurants=f"{warehouse_schema}.{RESTAURANTS.name}",
            key="restaurant_key",
            wait_threshold=HIGH_WAIT_MINUTES,
        )
        catalog.create_or_alter_view(
            lake.spark, f"{lake.catalog_schema('mart')}.{name}", query
        )


def read_mart(lake: Lake, name: str) -> DataFrame:
    """Read a published mart view."""
    return lake.spark.table(f"{lake.catalog_schema('mart')}.{name}")


def mart_totals(lake: Lake) -> DataFrame:
    """Return rows, orders and revenue per view. Totals reconcile unless facts lack a restaurant."""
    totals = []
    for name in MART_SQL:
        view = read_mart(lake, name)
        revenue = "total_revenue" if "total_revenue" in view.columns else lit(None)
        totals.append(
            view.select(
                lit(name).alias("mart_name"),
                count("*").alias("row_count"),
                coalesce(F.sum("total_orders"), lit(0)).alias("total_orders"),
                money_sum(revenue).alias("total_revenue"),
            )
        )
    return reduce(DataFrame.unionByName, totals)


def refresh_daily_orders(lake: Lake) -> DataFrame:
    """Incrementally update the daily report for the loads that changed since its last refresh.

    Partial aggregates per load date and order date are stored with the report. A refresh reads
    only the changed staging partitions, replaces their aggregates, and recomputes the order dates
    found in either the old or the new aggregates; those rows are flagged ``refreshed``.
    """
    store = lake.report("daily_orders")
    snapshot = store.snapshot()
    current_staging = lake.staging.snapshot()
    previous_staging = lake.staging.snapshot(
        snapshot.progress.get("staging_version", 0)
    )
    changed_dates = current_staging[STAGED_ORDERS].changed_dates(
        previous_staging[STAGED_ORDERS]
    )

    new_partials = _daily_partial_aggregates(
        current_staging[STAGED_ORDERS].only(changed_dates).read()
    )
    partials_table = Table("contributions", new_partials.schema)
    old_partials = snapshot[partials_table].read()
    is_changed = col("load_date").isin(list(changed_dates))
    partials = store.write(
        partials_table, old_partials.filter(~is_changed).unionByName(new_partials)
    )

    affected_dates = (
        old_partials.unionByName(partials.read())
        .filter(is_changed)
        .select("order_date")
        .distinct()
    )
    refreshed = _build_daily_report(
        join_aggregate(partials.read(), affected_dates, ["order_date"], "left_semi")
    )
    report_table = Table("daily_orders", refreshed.schema)
    unchanged = join_aggregate(
        snapshot[report_table].read(), affected_dates, ["order_date"], "left_anti"
    )
    unchanged = unchanged.withColumn("refreshed", lit(False))
    report = store.write(report_table, refreshed.unionByName(unchanged))
    snapshot.publish(
        partials, report, progress={"staging_version": current_staging.version}
    )
    return report.read()


def _daily_partial_aggregates(staging: DataFrame) -> DataFrame:
    return (
        flag_delivery(order_facts(staging))
        .groupBy("load_date", "order_date")
        .agg(
            count("*").alias("orders"),
            count("total_amount").alias("priced_orders"),
            F.sum("total_amount").alias("revenue"),
            count_if("delivered").alias("delivered_orders"),
        )
    )


def _build_daily_report(partials: DataFrame) -> DataFrame:
    return partials.groupBy("order_date").agg(
        F.sum("orders").alias("total_orders"),
        money_sum("revenue").alias("total_revenue"),
        expr("try_divide(double(sum(revenue)), sum(priced_orders)) AS avg_order_value"),
        F.sum("delivered_orders").alias("delivered_orders"),
        lit(True).alias("refreshed"),
    )
