"""Tests that sketch estimates are within tolerance of exact counts and ranks."""

import math
from collections import Counter

import pytest

from orderhouse.operators import sketches
from orderhouse.plans import reports
from orderhouse.queries import analytics
from tests.support import connect_duckdb, collect_rows, create_staged_df

DATA_DIR_FIXTURES = ["large_sample_dir", "awkward_dir", "empty_dir"]

ACTIVE_CUSTOMERS_SQL = """
    WITH seen AS (
        SELECT DISTINCT city, order_placed_at::DATE AS day, customer_id FROM stg_orders
        WHERE trim(customer_id, ' ') <> '' AND order_placed_at IS NOT NULL
    )
    SELECT own.city, own.day, count(*) FILTER (seen.day = own.day), count(DISTINCT customer_id)
    FROM (SELECT DISTINCT city, day FROM seen) AS own
    JOIN seen ON seen.city IS NOT DISTINCT FROM own.city AND own.day - seen.day BETWEEN 0 AND 27
    GROUP BY own.city, own.day"""
SORTED_MINUTES_SQL = """
    SELECT city, date_trunc('month', order_placed_at)::DATE, measure, list_sort(list(value))
    FROM stg_orders UNPIVOT (value FOR measure IN (kpt_duration_minutes, rider_wait_time_minutes))
    WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL"""


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_active_customer_estimates_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = {
        row[:2]: row[2:]
        for row in connect_duckdb(data_dir).execute(ACTIVE_CUSTOMERS_SQL).fetchall()
    }
    estimates = collect_rows(analytics.approx_active_customers(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)


def test_incremental_loads_merge_into_stored_sketches(spark, lake):
    reports.track_active_customers(
        lake, create_staged_df(spark, {"customer_id": "a"}, {"customer_id": "b"})
    )
    incremental_df = create_staged_df(spark, {"customer_id": "b"}, {"customer_id": "c"})
    for _ in range(2):
        estimates_df = reports.track_active_customers(lake, incremental_df)
        assert collect_rows(estimates_df, "daily_customers", "customers_28d") == [
            (3, 3)
        ]


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_percentile_rank_error_is_within_half_a_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    values_by_group = {
        row[:3]: row[3]
        for row in connect_duckdb(data_dir).execute(SORTED_MINUTES_SQL).fetchall()
    }
    estimates = collect_rows(analytics.approx_sla_percentiles(spark, data_dir))
    assert len(estimates) == len(values_by_group)
    for city, month, measure, count, *percentiles in estimates:
        sorted_values = values_by_group[city, month, measure]
        assert count == len(sorted_values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def assert_heavy_hitters(heavy_hitters, ids_by_kind):
    for kind, ids in ids_by_kind.items():
        exact_counts = Counter(entity_id for entity_id in ids if entity_id is not None)
        total = exact_counts.total()
        reported = {row[1]: row[2:] for row in heavy_hitters if row[0] == kind}
        assert {
            entity_id
            for entity_id, count in exact_counts.items()
            if count >= total / 1000
        } <= set(reported)
        for entity_id, (estimate, reported_total) in reported.items():
            assert reported_total == total
            assert (
                exact_counts[entity_id]
                >= total / 2000
                >= abs(estimate - exact_counts[entity_id])
            )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_finds_all_heavy_hitters(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = (
        connect_duckdb(data_dir)
        .execute("SELECT restaurant_id, customer_id FROM stg_orders")
        .fetchall()
    )
    heavy_hitters = collect_rows(analytics.approx_heavy_hitters(spark, data_dir))
    ids_by_kind = {
        "restaurant": [row[0] for row in rows],
        "customer": [row[1] for row in rows],
    }
    assert_heavy_hitters(heavy_hitters, ids_by_kind)


def test_finds_heavy_hitters_at_threshold_among_many_rare_ids(spark):
    id_expr = "string(if(id < 100000, id % 250, id))"
    orders_df = spark.range(0, 400_000, numPartitions=3).selectExpr(
        f"{id_expr} AS restaurant_id", "string(NULL) AS customer_id"
    )
    ids = [str(i % 250 if i < 100_000 else i) for i in range(400_000)]
    assert_heavy_hitters(
        collect_rows(sketches.approx_heavy_hitters(orders_df)), {"restaurant": ids}
    )
