"""End-to-end tests of seven synthetic orders from CSV to every mart, with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from orderhouse import Lake
from orderhouse.operators import marts as measures
from orderhouse.operators.quality import dq_status_distribution
from orderhouse.operators.staging import ignore_case_and_padding
from orderhouse.operators.warehouse import order_facts
from orderhouse.plans import daily, loading, marts
from tests.support import (
    DAY_1,
    DAY_2,
    make_export_csv,
    collect_rows,
    create_staged_df,
    make_upload_row,
    create_uploads_df,
    collect_values,
)

COLUMNS = (
    """restaurant_id restaurant_name subzone city order_id order_placed_at order_status
    delivery distance bill_subtotal total rating kpt_duration_minutes rider_wait_time_minutes
    customer_id""".split()
)
ORDERS = """\
R1|Alpha|North|Avon|O1|11:38 PM, September 10 2024|Delivered|Fleet|3km|1,200|1,234.50|5|20|10|C1
R1|Apex|East|Avon|O2|11:05 PM, September 10 2024|Delivered|Fleet|<1km|90|100||10|10.01|C2
R2|Apex|West|Avon|O3|11:59 PM, September 10 2024|Rejected|Fleet|2km|60|65.50|6|||C1
R2|Apex|West|Avon|O4|12:00 AM, September 11 2024||Self|-1km|-5|-20|0|5|12|
|Ghost|South|Brook|O5||Delivered|Self|||||||C3
R1|Alpha|North|Avon|O1|11:38 PM, September 10 2024|Delivered|Fleet|3km|1,200|1,234.50|5|20|10|C1
R3|Cove|South|Brook|O6|12:30 PM, September 11 2024|Delivered|Fleet|4km|50|50|4|8|2|"""
TENTH = date(2024, 9, 10)
ELEVENTH = date(2024, 9, 11)
PREPARATION = approx(50 / 3)
WAIT = approx(30.01 / 3)


@pytest.fixture(scope="module")
def finished(spark):
    """Run the daily pipeline twice on the same input and return the lake and the second result."""
    orders = [dict(zip(COLUMNS, line.split("|"))) for line in ORDERS.splitlines()]
    csv_missing_last_field = make_export_csv(*orders[5:]).removesuffix(",\n")
    uploads_df = create_uploads_df(
        spark,
        make_upload_row(1, make_export_csv(*orders[:5])),
        make_upload_row(2, csv_missing_last_field, DAY_2),
    )
    lake = Lake.scratch(spark, in_catalog=True)
    uploads_df.write.parquet(f"{lake.root}/uploads")
    daily.run_daily(spark, f"{lake.root}/uploads", lake.root, lake.catalog_prefix)
    return lake, daily.run_daily(
        spark, f"{lake.root}/uploads", lake.root, lake.catalog_prefix
    )


def test_layer_row_counts(finished):
    lake, run = finished
    tables = (lake.staged_orders(), lake.restaurants(), lake.customers(), lake.facts())
    assert [table.count() for table in tables] == [7, 4, 4, 6]
    assert run.broken_constraints == []
    assert collect_rows(run.load_verdicts, "load_date", "source_rows") == [
        (DAY_1, 5),
        (DAY_2, 2),
    ]


def test_quality_findings(finished):
    findings = {}
    for check, item, count in collect_rows(finished[1].quality_findings):
        findings.setdefault(check, {})[item] = count
    assert findings == {
        "rows_by_load_date": {"2026-07-01": 5, "2026-07-02": 2},
        "duplicate_order": {"O1": 2},
        "missing_field": dict(
            order_id=0, restaurant_id=1, customer_id=2, order_placed_at=1
        ),
        "numeric_range": dict(total=1, bill_subtotal=1, distance=1, rating=1),
        "order_status": {"Delivered": 5, "": 1, "Rejected": 1},
        "delivery": {"Fleet": 5, "Self": 2},
    }


def test_daily_and_hourly_marts(finished):
    lake, run = finished
    assert collect_rows(run.daily_orders) == [
        (None, 1, None, None, None, None, None, 1, 0),
        (TENTH, 4, 2634.5, 658.625, 2.125, PREPARATION, WAIT, 3, 1),
        (ELEVENTH, 1, -20, -20, -1, 5, 12, 0, 1),
    ]
    assert collect_rows(marts.read_mart(lake, "mart_hourly_demand")) == [
        (None, 1, None, None, None, None),
        (0, 1, -20, -20, 5, 12),
        (23, 4, 2634.5, 658.625, PREPARATION, WAIT),
    ]


def test_restaurant_and_delivery_sla_marts(finished):
    lake, _ = finished
    assert collect_rows(marts.read_mart(lake, "mart_restaurant_performance")) == [
        ("", "Ghost", "South", "Brook", 1, None, None, None, None, None),
        (
            "R1",
            "Apex",
            "North",
            "Avon",
            3,
            2569,
            approx(2569 / 3),
            5,
            PREPARATION,
            WAIT,
        ),
        ("R2", "Apex", "West", "Avon", 2, 45.5, 22.75, 3, 5, 12),
    ]
    assert collect_rows(marts.read_mart(lake, "mart_delivery_sla")) == [
        (None, None, "Self", 1, None, None, None, 0, 0),
        (TENTH, 23, "Fleet", 4, 2.125, PREPARATION, WAIT, 1, 25),
        (ELEVENTH, 0, "Self", 1, -1, 5, 12, 1, 100),
    ]


def test_kpis(finished):
    lake, _ = finished
    facts_df = lake.facts()
    restaurants_df = lake.restaurants()
    top_df = measures.kpi_top_restaurants(
        measures.mart_restaurant_performance(facts_df, restaurants_df)
    )
    assert collect_rows(top_df, "revenue_rank", "restaurant_id") == [
        (1, "R1"),
        (2, "R2"),
        (3, ""),
    ]
    assert collect_rows(measures.kpi_demand(facts_df)) == [(6, 2614.5, 522.9)]
    assert collect_rows(
        measures.kpi_peak_hour(measures.mart_hourly_demand(facts_df))
    ) == [(23, 4)]
    assert collect_rows(measures.kpi_rider_wait(facts_df)) == [
        (10.5025, Decimal("33.33"))
    ]
    assert dict(collect_rows(measures.kpi_branch_count(restaurants_df))) == dict(
        Apex=2, Cove=1, Ghost=1
    )
    strict_sla_df = measures.mart_delivery_sla(facts_df, wait_threshold=9.5)
    assert collect_values(strict_sla_df, "high_rider_wait_orders") == [0, 1, 3]


def test_run_fails_fast_when_target_is_not_a_directory(spark, finished, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(NotADirectoryError):
        daily.run_daily(spark, f"{finished[0].root}/uploads", str(tmp_path / "file"))


def test_incremental_refresh_updates_only_affected_dates_and_matches_full_recompute(
    spark, lake
):
    def make_order(day, load_date):
        return {
            "order_placed_at": day and datetime(2026, 6, day),
            "load_date": load_date,
        }

    def refresh_and_get_updated_days():
        report_df = marts.refresh_daily_orders(lake)
        expected_df = measures.mart_daily_orders(order_facts(lake.staged_orders()))
        mart_columns = report_df.drop("refreshed").columns
        assert collect_rows(report_df, *mart_columns) == collect_rows(
            expected_df, *mart_columns
        )
        return [
            day and day.day
            for day in collect_values(report_df.filter("refreshed"), "order_date")
        ]

    initial_df = create_staged_df(
        spark,
        make_order(1, DAY_1),
        make_order(2, DAY_1),
        make_order(2, DAY_2),
        make_order(3, DAY_2),
    )
    loading.append_staged(lake, initial_df)
    assert refresh_and_get_updated_days() == [1, 2, 3]
    loading.replace_load_dates(
        lake,
        create_staged_df(spark, make_order(4, DAY_2), make_order(None, DAY_2)),
        [DAY_2],
    )
    assert refresh_and_get_updated_days() == [None, 2, 4]
    assert refresh_and_get_updated_days() == []


def test_text_comparison_can_ignore_case_and_padding(spark):
    statuses = ("Delivered", "DELIVERED", "delivered ", " Delivered")
    orders_df = create_staged_df(
        spark, *({"order_status": status} for status in statuses)
    )
    for df, expected_delivered in (
        (orders_df, 1),
        (ignore_case_and_padding(orders_df), 3),
    ):
        daily_orders_df = measures.mart_daily_orders(order_facts(df))
        assert collect_values(daily_orders_df, "delivered_orders") == [
            expected_delivered
        ]
        assert (
            max(collect_values(dq_status_distribution(df), "order_count"))
            == expected_delivered
        )
