"""Test the analytical queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderhouse.queries import all_queries
from tests import awkward
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON,
    make_export_csv,
    record,
    collect_rows,
    make_staged_row,
    make_upload_row,
)

QUERIES = all_queries()
# The default order date, taken from ``NOON``. It is a Tuesday.
TODAY = NOON.date()
COLUMN_ALIASES = {
    "restaurant": "restaurant_id",
    "name": "restaurant_name",
    "customer": "customer_id",
    "order": "order_id",
    "at": "order_placed_at",
    "status": "order_status",
    "wait": "rider_wait_time_minutes",
    "prep": "kpt_duration_minutes",
    "items": "items_in_order",
    "offer": "discount_construct",
    "reason": "cancellation_rejection_reason",
}


def make_order_row(**overrides):
    typed_overrides = {
        k: Decimal(v) if isinstance(v, int) else v for k, v in overrides.items()
    }
    return make_staged_row(
        **{
            COLUMN_ALIASES.get(name, name): value
            for name, value in typed_overrides.items()
        }
    )


def offset_from_noon(days=0, **timedelta_kwargs):
    return NOON + timedelta(days, **timedelta_kwargs)


def day(offset_days):
    return offset_from_noon(offset_days).date()


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name, orders=(), **tables):
        data_dir = awkward.write_tables(
            tmp_path, {"stg_orders": list(orders), **tables}
        )
        return collect_rows(QUERIES[query_name](spark, data_dir))

    return run_query


def test_demand_weekday_hour(result):
    orders = [
        make_order_row(city="A", at=ts)
        for ts in (
            NOON,
            NOON,
            offset_from_noon(-1, hours=1),
            offset_from_noon(-1, hours=1),
        )
    ]
    assert result(
        "demand_weekday_hour", [*orders, make_order_row(city="A", at=None)]
    ) == [
        ("A", 1, 13, 2, 20, 0.5, True),
        ("A", 2, 12, 2, 20, 0.5, False),
    ]


def test_demand_rolling_trend(result):
    orders = [
        make_order_row(),
        make_order_row(),
        make_order_row(at=offset_from_noon(6), total=None),
        make_order_row(at=offset_from_noon(7)),
        make_order_row(at=offset_from_noon(13)),
    ]
    assert result("demand_rolling_trend", orders) == [
        ("R1", day(0), 2, 2, 20, 0, None),
        ("R1", day(6), 1, 3, 20, 0, None),
        ("R1", day(7), 1, 2, 10, 2, 0.0),
        ("R1", day(13), 1, 2, 20, 3, pytest.approx(-1 / 3)),
    ]


def test_demand_area_rollup(result):
    assert result(
        "demand_area_rollup",
        [
            make_order_row(city="A", subzone="x"),
            make_order_row(city="A", customer="C2"),
        ],
    ) == [
        ("all", None, None, 2, 20, 1, 2),
        ("city", "A", None, 2, 20, 1, 2),
        ("subzone", "A", None, 1, 10, 1, 1),
        ("subzone", "A", "x", 1, 10, 1, 1),
    ]


def test_demand_anomalies(result):
    today_counts = {"A": 29, "B": 28, "C": 4, "D": 3}
    orders = [
        make_order_row(city=city, at=offset_from_noon(-7 * week))
        for city in today_counts
        for week in (1, 2, 3, 4)
    ] * 16
    orders += [
        make_order_row(city=city)
        for city, count in today_counts.items()
        for _ in range(count)
    ]
    labeled_counts = zip(today_counts.items(), ("surge", "normal", "normal", "drop"))
    assert result("demand_anomalies", orders) == [
        (city, TODAY, count, 16.0, label) for (city, count), label in labeled_counts
    ]


def test_sla_breach_streaks(result):
    waits = [(0, 11), (1, 12), (1, 3), (2, 10), (3, 11), (5, 11)]
    orders = [
        make_order_row(at=offset_from_noon(days), wait=wait) for days, wait in waits
    ]
    assert result("sla_breach_streaks", orders) == [("R1", day(0), day(1), 2, 3, 2)]


def test_sla_wait_percentiles(result):
    orders = [
        make_order_row(delivery="D", wait=wait) for wait in (None, *range(-1, 10))
    ]
    assert result("sla_wait_percentiles", orders) == [("D", 12, 11, 4, 8, 9, 9)]


def test_restaurant_history(result):
    orders = [
        make_order_row(load_date=day(days), name=name)
        for days, name in ((0, "a"), (2, "a"), (3, "b"), (5, "a"))
    ]
    assert result("restaurant_history", orders) == [
        ("R1", 1, "a", None, None, day(0), day(3)),
        ("R1", 2, "b", None, None, day(3), day(5)),
        ("R1", 3, "a", None, None, day(5), None),
    ]


def test_restaurant_identity_groups(result):
    restaurants = [
        ("3", "Cove"),
        ("2", " cove"),
        ("2", "Bay"),
        ("1", "BAY"),
        ("4", " "),
        ("5", " "),
    ]
    orders = [
        make_order_row(restaurant=restaurant_id, name=name, subzone="x", city="A")
        for restaurant_id, name in restaurants
    ]
    expected = [
        ("1", "1", 3),
        ("2", "1", 3),
        ("3", "1", 3),
        ("4", "4", 1),
        ("5", "5", 1),
    ]
    assert result("restaurant_identity_groups", orders) == expected


def test_restaurant_monthly_ranking(result):
    sales = [("a", 0, 5), ("b", 0, 9), ("a", 1, 7), ("b", 1, 7), ("a", 70, None)]
    orders = [
        make_order_row(restaurant=restaurant_id, at=offset_from_noon(days), total=total)
        for restaurant_id, days, total in sales
    ]
    assert result("restaurant_monthly_ranking", orders) == [
        ("a", date(2026, 6, 1), None, 1, 5, 2, 0.5, None),
        ("a", date(2026, 7, 1), None, 1, 7, 1, 0.5, 2),
        ("a", date(2026, 9, 1), None, 1, 0, 1, 1.0, None),
        ("b", date(2026, 6, 1), None, 1, 9, 1, 0.5, None),
        ("b", date(2026, 7, 1), None, 1, 7, 1, 0.5, 1),
    ]


def test_restaurant_repeat_customers(result):
    orders = [
        *(make_order_row(at=offset_from_noon(days)) for days in (0, 0, 2, 7)),
        make_order_row(customer="C2"),
    ]
    assert result("restaurant_repeat_customers", orders) == [("R1", 4, 2, 1, 3.5)]


def test_restaurant_switch_rank(result):
    # At convergence, the PageRank scores satisfy a = 0.075 + 0.85 * b / 2 and a + b = 1.
    assert result(
        "restaurant_switch_rank",
        [make_order_row(restaurant="a"), make_order_row(restaurant="b")],
    ) == [
        ("a", 0, 1, pytest.approx(0.5 / 1.425)),
        ("b", 1, 0, pytest.approx(0.925 / 1.425)),
    ]


def test_customer_rfm(result):
    order_versions = [
        make_order_row(total=99),
        make_order_row(total=5, load_date=DAY_2),
    ]
    orders = [
        *order_versions,
        make_order_row(order="O2", total=None),
        make_order_row(customer="C2", at=offset_from_noon(3)),
    ]
    assert result("customer_rfm", orders) == [
        ("C1", 3, 2, 5, 1, 3, 1),
        ("C2", 0, 1, 10, 3, 1, 3),
    ]


def test_customer_cohort_retention(result):
    visits = [("a", 0), ("b", 5), ("a", 13), ("a", 14), ("c", 6)]
    assert result(
        "customer_cohort_retention",
        [
            make_order_row(customer=customer_id, at=offset_from_noon(days))
            for customer_id, days in visits
        ],
    ) == [
        (day(-1), 0, 2, 2, 1.0),
        (day(-1), 2, 1, 2, 0.5),
        (day(6), 0, 1, 1, 1.0),
    ]


def test_kitchen_peak_load(result):
    midnight = datetime(2026, 7, 1)
    order_timings = {
        "a": (-10, 15),
        "b": (0, 20),
        "c": (5, 1),
        "d": (30, 1),
        "e": (30, 0),
    }
    orders = [
        make_order_row(
            order=order_id, at=midnight + timedelta(minutes=offset), prep=prep_minutes
        )
        for order_id, (offset, prep_minutes) in order_timings.items()
    ]
    assert result("kitchen_peak_load", orders) == [
        ("R1", TODAY, 1, 1, midnight - timedelta(minutes=10), 1.0),
        ("R1", day(1), 3, 2, midnight, pytest.approx(5 / 3)),
    ]


def test_frequent_item_sets(result):
    baskets = ["1 x a, 2 x b, 1 x c"] * 5 + ["1 x a, 1 x d"] * 4 + ["1 x a", "junk"]
    orders = [
        make_order_row(order=str(index), items=items)
        for index, items in enumerate(baskets)
    ]
    expected = [
        ("a, b", 2, 5, 1.0),
        ("a, b, c", 3, 5, 2.0),
        ("a, c", 2, 5, 1.0),
        ("b, c", 2, 5, 2.0),
    ]
    assert result("frequent_item_sets", orders + orders[:1]) == expected


def test_menu_item_demand(result):
    orders = [
        make_order_row(items="1 x Pie, 2 x Pie, 1 x Tea"),
        make_order_row(items="2 x Tea, x Bun, 1 x 2 x 4"),
    ]
    expected = [
        ("R1", "2 x 4", 1, 1, 3),
        ("R1", "Pie", 3, 1, 1),
        ("R1", "Tea", 3, 2, 1),
    ]
    assert result("menu_item_demand", orders) == expected


def test_discount_performance(result):
    offer_orders = [
        make_order_row(offer="half", bill_subtotal=30, gold_discount=4),
        make_order_row(offer="half", total=None),
    ]
    assert result(
        "discount_performance", [make_order_row(bill_subtotal=20), *offer_orders]
    ) == [
        (None, 1, 1, 0, 10, 20.0, 1.0),
        ("half", 2, 1, 4, 10, 30.0, 1.5),
    ]


def test_undelivered_order_losses(result):
    undelivered_orders = [
        make_order_row(status="", reason="b", restaurant_penalty_rejection=3),
        make_order_row(status="x", reason="a"),
    ]
    orders = [
        make_order_row(status="Delivered"),
        make_order_row(status=None),
        *undelivered_orders,
    ]
    assert result("undelivered_order_losses", orders) == [
        ("R1", 4, 2, 20, 0, 3, "a", 1)
    ]


def test_ratings_by_rider_wait(result):
    normal_wait_orders = [
        make_order_row(wait=10, rating=5),
        make_order_row(wait=1, rating=9),
        make_order_row(wait=0, customer_complaint_tag="t"),
    ]
    assert result(
        "ratings_by_rider_wait",
        [*normal_wait_orders, make_order_row(wait=11, rating=0), make_order_row()],
    ) == [
        (None, "high", 1, 1, 0.0, 0, 0),
        (None, "normal", 3, 1, 5.0, 1, Decimal("33.33")),
        (None, "unknown", 1, 0, None, 0, 0),
    ]


def test_ready_signal_cost(result):
    signals = [
        ("late", 12),
        ("late", 8),
        ("late", 10),
        ("on time", 4),
        ("on time", None),
    ]
    assert result(
        "ready_signal_cost",
        [
            make_order_row(order_ready_marked=signal, wait=wait)
            for signal, wait in signals
        ],
    ) == [
        ("R1", "late", 3, 1, 0.75, 10.0, 18.0),
        ("R1", "on time", 1, 0, 0.25, 4.0, -6.0),
    ]


def test_order_corrections(result):
    orders = [
        make_order_row(),
        make_order_row(load_date=DAY_2),
        make_order_row(load_date=DAY_3, rating=4),
    ]
    assert result("order_corrections", orders) == [
        ("O1", DAY_3, DAY_2, None, None, 10, 10, None, 4)
    ]


def test_double_counted_revenue(result):
    orders = [
        make_order_row(),
        make_order_row(load_date=DAY_2, total=7, at=offset_from_noon(1)),
        make_order_row(order=" "),
        make_order_row(order=" "),
    ]
    expected = [(day(0), 3, 30, 2, 20, 10), (day(1), 1, 7, 1, 7, 0)]
    assert result("double_counted_revenue", orders) == expected


def test_reconcile_layers(result):
    raw_records = [record(order_id=order_id) for order_id in "aab"]
    orders = [
        make_order_row(order="b"),
        make_order_row(order="c"),
        make_order_row(order="d", customer=None),
    ]
    facts = [{"order_id": order_id, "load_date": DAY_1} for order_id in "bde"]
    actual = result("reconcile_layers", orders, raw_orders=raw_records, wh_orders=facts)
    assert actual == [(DAY_1, 3, 3, 2, 3, 1, 2, 1, 2)]


def test_dq_load_calendar(result):
    orders = [
        make_order_row(),
        make_order_row(at=None),
        make_order_row(at=offset_from_noon(2)),
        make_order_row(load_date=DAY_3),
    ]
    assert result("dq_load_calendar", orders) == [
        (DAY_1, False, 3, 0, 1, 1, 1),
        (DAY_2, True, 0, 0, 0, 0, None),
        (DAY_3, False, 1, 1, 0, 0, 3),
    ]


def test_dq_column_profile(result):
    profile = result(
        "dq_column_profile",
        [make_order_row(city=city) for city in (None, "", " ", "é😋", "é😋")],
    )
    assert len(profile) == 29
    assert {
        ("city", 1, 2, 3, 2),
        ("total", 0, 0, 1, None),
        ("review", 5, 0, 0, None),
    } < set(profile)


def test_dq_bill_mismatches(result):
    valid_order = make_order_row(
        bill_subtotal=11, packaging_charges=2, brand_pack_discount=3
    )
    orders = [
        valid_order,
        make_order_row(),
        make_order_row(bill_subtotal=14, gold_discount=1),
    ]
    assert result("dq_bill_mismatches", orders) == [("O1", "R1", DAY_1, 10, 13, -3)]


def test_header_drift(result):
    drifted_csv = make_export_csv().replace("City", "city").rstrip() + ",Total"
    actual = result(
        "header_drift",
        order_files=[
            make_upload_row(1, drifted_csv),
            make_upload_row(2, make_export_csv()),
            make_upload_row(3, ""),
        ],
    )
    expected_drifts = {"City": "missing", "Total": "repeated", "city": "unexpected"}
    assert actual == [
        (1, header, DAY_1, "orders.csv", drift)
        for header, drift in expected_drifts.items()
    ]
