"""Regression tests that keep the physical plans of the core reports scalable."""

import re
from unittest import mock

import pytest

from orderhouse.operators import exports, warehouse
from orderhouse.plans.warehouse import rebuild_warehouse
from orderhouse.queries import all_queries
from orderhouse.sources.store import Store
from orderhouse.sources.tables import read_table
from tests.support import get_physical_plan, create_staged_df


def test_mart_uses_column_pruning_and_predicate_pushdown(spark, settings, awkward_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(all_queries()["kpi_peak_hour"](spark, awkward_dir))
    pushed_filter_cols = re.findall(
        r"IsNotNull\((\w+)\)", plan.partition("PushedFilters")[2]
    )
    assert sorted(pushed_filter_cols) == [
        "customer_id",
        "order_placed_at",
        "restaurant_id",
    ]
    assert (
        "struct<restaurant_id:string,order_placed_at:timestamp_ntz,customer_id:string>"
        in plan
    )


def test_load_calendar_scans_staging_once(spark, awkward_dir):
    plan = get_physical_plan(all_queries()["dq_load_calendar"](spark, awkward_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_labels_are_hash_aggregated_before_any_sort(spark, awkward_dir):
    plan = get_physical_plan(
        warehouse.restaurant_labels(read_table(spark, awkward_dir, "stg_orders"))
    )
    scan_stage = plan.rpartition("Exchange")[2]
    assert "HashAggregate" in scan_stage and "Sort" not in scan_stage


def test_reader_extracts_header_once_and_previews_skip_record_parsing(
    spark, settings, awkward_dir
):
    settings({"spark.sql.debug.maxToStringFields": "1000"})
    files_df = read_table(spark, awkward_dir, "order_files")
    assert (
        get_physical_plan(exports.read_order_files(files_df)).count("regexp_extract(")
        == 1
    )
    assert (
        get_physical_plan(exports.file_previews(files_df, "upload_id"))
        .rpartition("Exchange")[2]
        .count("regexp_extract_all(concat")
        == 1
    )


def test_rebuild_with_constraint_violations_writes_nothing(spark, lake):
    with mock.patch.object(Store, "write", side_effect=AssertionError):
        violations = rebuild_warehouse(
            lake, create_staged_df(spark, {}, {"order_id": None})
        )
    assert [tuple(violation) for violation in violations] == [
        ("fact_orders", "order_id", "not_null", 1)
    ]


def test_hot_keys_for_both_dimensions_are_detected_in_one_pass(
    spark, settings, awkward_dir
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    staging_df = read_table(spark, awkward_dir, "stg_orders")
    with mock.patch.object(
        staging_df, "freqItems", wraps=staging_df.freqItems
    ) as freq_items_spy:
        dimensions = (
            warehouse.dim_restaurant(staging_df),
            warehouse.dim_customer(staging_df),
        )
        assert (
            get_physical_plan(
                warehouse.facts_with_dimension_keys(staging_df, *dimensions)
            ).count("Generate explode")
            == 2
        )
    assert freq_items_spy.call_count == 1
