"""Streams produce the expected result regardless of micro-batch boundaries or interruptions."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from orderhouse.plans import loading
from orderhouse.queries import streams
from orderhouse.schema import STAGING_SCHEMA
from orderhouse.sources.store import TableFiles
from orderhouse.sources.tables import INPUT_SCHEMAS, stream_parquet
from orderhouse.streaming import alerts, ingest, reports
from tests.support import (
    DAY_2,
    make_export_csv,
    create_raw_df,
    collect_rows,
    create_staged_df,
    make_upload_row,
    create_uploads_df,
)

STREAMS = [
    (ingest.stream_files_to_staging, "order_files", ingest.staged_files),
    (ingest.stream_stage_orders, "raw_orders", ingest.intake_counts),
    (reports.stream_delivery_sla, "stg_orders", reports.delivery_sla),
    (reports.stream_demand_windows, "stg_orders", reports.demand_windows),
    (reports.stream_latest_orders, "stg_orders", reports.current_orders),
    (alerts.stream_wait_alerts, "stg_orders", alerts.wait_episodes),
]


def test_late_order_merges_two_episodes_across_week_boundary(spark, lake, tmp_path):
    sunday_night = datetime(2026, 3, 8, 23, 30)

    def run_batch(*minute_offsets):
        timestamps = (
            sunday_night + timedelta(minutes=offset) for offset in minute_offsets
        )
        orders = (
            {
                "order_id": str(ts),
                "order_placed_at": ts,
                "rider_wait_time_minutes": Decimal(11),
            }
            for ts in timestamps
        )
        create_staged_df(spark, *orders).write.mode("append").parquet(str(tmp_path))
        stream_df = stream_parquet(spark, str(tmp_path), STAGING_SCHEMA)
        alerts.stream_wait_alerts(lake, stream_df).awaitTermination()
        return collect_rows(alerts.wait_episodes(lake), "slow_orders", "alert")

    assert run_batch(0, 60, 91) == [(1, False)] * 3
    assert run_batch(30, 60) == [(1, False), (3, True)]


def test_stream_leaves_session_conf_unchanged(spark, lake, empty_dir):
    original_conf = spark.conf.getAll
    stream_df = stream_parquet(spark, f"{empty_dir}/stg_orders.parquet", STAGING_SCHEMA)
    reports.stream_demand_windows(lake, stream_df).awaitTermination()
    assert spark.conf.getAll == original_conf


def run_streams(spark, query_names, data_dir):
    with ThreadPoolExecutor(len(query_names)) as pool:
        return list(
            pool.map(
                lambda name: getattr(streams, name)(spark.newSession(), data_dir),
                query_names,
            )
        )


def test_report_streams_count_only_published_rows(spark, lake):
    slow_order = {"rider_wait_time_minutes": "11"}
    loading.load_records(
        lake, create_raw_df(spark, slow_order | {"order_id": "replaced"})
    )
    rejected_order = slow_order | {
        "order_id": "rejected",
        "load_date": DAY_2,
        "total": "?",
    }
    loading.load_records(lake, create_raw_df(spark, slow_order, rejected_order))
    query_names = [
        start_stream.__name__
        for start_stream, table, _ in STREAMS
        if table == "stg_orders"
    ]
    sla_df, windows_df, latest_df, episodes_df = run_streams(
        spark, query_names, lake.root
    )
    assert (
        collect_rows(sla_df, "total_orders")
        == collect_rows(episodes_df, "slow_orders")
        == [(1,)]
    )
    assert collect_rows(windows_df, "total_orders") == [(1,)] * 4
    assert collect_rows(latest_df, "order_id") == [("O1",)]


@pytest.fixture
def folders_read(monkeypatch):
    """Record the folders read through ``TableFiles.read`` during a test."""
    seen, original_read = set(), TableFiles.read
    monkeypatch.setattr(
        TableFiles,
        "read",
        lambda files, *args: seen.update(files.folders) or original_read(files, *args),
    )
    return seen


def test_latest_orders_batch_writes_only_changed_orders(
    spark, lake, tmp_path, folders_read
):
    def run_batch(*order_versions):
        create_staged_df(spark, *order_versions).write.mode("append").parquet(
            str(tmp_path)
        )
        stream_df = stream_parquet(spark, str(tmp_path), STAGING_SCHEMA)
        reports.stream_latest_orders(lake, stream_df).awaitTermination()
        return (
            lake.report(reports.CURRENT_ORDERS)
            .snapshot()
            .tables[reports.CURRENT_ORDERS]
        )

    files_before = run_batch(
        *(
            {"order_id": order_id}
            for order_id in ("repeated", "older", "newer", "untouched")
        )
    )
    totals = {"repeated": 10, "older": 9, "newer": 11}
    files_after = run_batch(
        *(
            {"order_id": order_id, "total": Decimal(total)}
            for order_id, total in totals.items()
        )
    )
    assert not folders_read and not (files_before - files_after).folders
    assert collect_rows((files_after - files_before).read(), "order_id") == [("newer",)]

    current_rows = collect_rows(reports.current_orders(lake))
    reports.compact_current_orders(lake)
    assert collect_rows(reports.current_orders(lake)) == current_rows
    assert lake.report(reports.CURRENT_ORDERS).read(reports.CURRENT_ORDERS).count() == 4


def test_corrected_file_rewrites_only_affected_folder(
    spark, lake, tmp_path, folders_read
):
    def run_batch(*uploads):
        create_uploads_df(spark, *uploads).write.mode("append").parquet(str(tmp_path))
        stream_df = stream_parquet(spark, str(tmp_path), INPUT_SCHEMAS["order_files"])
        folders_read.clear()
        ingest.stream_files_to_staging(lake, stream_df).awaitTermination()
        return set(lake.staging.snapshot().tables["stg_orders"].folders)

    unaffected_folders = run_batch(
        make_upload_row(1, make_export_csv({}), file_name="other.csv"),
        make_upload_row(2, make_export_csv({}), DAY_2),
    )
    superseded_folders = (
        run_batch(make_upload_row(3, make_export_csv({"order_id": "old"})))
        - unaffected_folders
    )
    current_folders = run_batch(
        make_upload_row(4, make_export_csv({"order_id": "new"}))
    )
    assert (
        unaffected_folders < current_folders
        and not superseded_folders & current_folders
    )
    assert not any(folder.endswith(str(DAY_2)) for folder in folders_read)
    assert collect_rows(lake.staged_orders(), "order_id") == [
        ("O1",),
        ("O1",),
        ("new",),
    ]
