"""The daily pipeline: from uploaded exports to published marts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from orderhouse.operators.loads import distinct_dates
from orderhouse.plans import landing, layers, loading, marts, reports, warehouse
from orderhouse.session import run_concurrently
from orderhouse.sources.filesystem import Folder
from orderhouse.sources.lake import Lake
from orderhouse.sources.tables import read_uploads


@dataclass(frozen=True)
class DailyRunResult:
    """Results of a daily run. On constraint violations, the marts show the previous warehouse."""

    load_verdicts: DataFrame
    quality_findings: DataFrame
    broken_constraints: list[Row]
    daily_orders: DataFrame


def run_daily(
    spark: SparkSession,
    source: str,
    target: str,
    catalog_prefix: str = "",
    load_date: date | None = None,
) -> DailyRunResult:
    """Process the uploads at ``source`` through every layer of the lake at ``target``.

    The source is a table of uploads, or CSV files if ``load_date`` is given. Both locations are
    validated first. Each step overwrites its previous output, so an interrupted run can be rerun.
    """
    uploads = read_uploads(spark, source, load_date)
    Folder(spark, target).create()
    lake = Lake(spark, target, catalog_prefix)

    manifest = landing.land_order_files(lake, uploads)
    layers.create_layers(lake)
    load_results = loading.load_files(lake, distinct_dates(manifest, "load_date"))
    staging = lake.staged_orders()
    findings, violations = run_concurrently(
        spark,
        lambda: reports.run_quality_checks(lake, staging),
        lambda: warehouse.rebuild_warehouse(lake, staging),
    )
    marts.publish_marts(lake)
    return DailyRunResult(
        load_results, findings, violations, marts.read_mart(lake, "mart_daily_orders")
    )
