"""Tests for repairing a legacy warehouse and adding audit timestamps."""

from datetime import UTC, datetime

import pytest

from orderhouse.plans import layers, warehouse
from orderhouse.queries import steps
from orderhouse.sources.tables import read_table
from tests.support import collect_rows, collect_values


@pytest.fixture
def old_tables(spark, awkward_dir):
    return [
        read_table(spark, awkward_dir, f"wh_{name}")
        for name in ("restaurants", "customers", "orders")
    ]


def test_repair_keeps_or_quarantines_every_fact_and_is_idempotent(lake, old_tables):
    def collect_warehouse_tables():
        return {
            name: collect_rows(files.read())
            for name, files in lake.warehouse.snapshot().tables.items()
        }

    layers.import_warehouse(lake, *old_tables)
    warehouse.repair_warehouse(lake)
    repaired_tables = collect_warehouse_tables()
    old_facts = set(collect_rows(old_tables[2]))
    assert collect_values(lake.restaurants(), "restaurant_key") == [-4, 2, 3, 2**40]
    assert len(repaired_tables["fact_orders"]) + len(
        repaired_tables["quarantined_facts"]
    ) == len(old_facts)
    assert {fact[:-1] for fact in repaired_tables["quarantined_facts"]} < old_facts
    assert set(collect_values(warehouse.repair_warehouse(lake), "status")) == {"kept"}
    assert collect_warehouse_tables() == repaired_tables


def test_repair_raises_on_conflicting_facts_with_same_key(lake, old_tables):
    restaurants_df, customers_df, facts_df = old_tables
    conflicting_df = facts_df.withColumn("order_key", facts_df.order_key * 0)
    layers.import_warehouse(lake, restaurants_df, customers_df, conflicting_df)
    with pytest.raises(ValueError, match="order_key"):
        warehouse.repair_warehouse(lake)
    assert lake.warehouse.snapshot().version == 1


def test_audit_timestamp_uses_fixed_or_current_time(spark, awkward_dir):
    staging_df = read_table(spark, awkward_dir, "stg_orders")
    fixed_time_df = steps.add_audit_time(spark, awkward_dir)
    assert set(collect_values(fixed_time_df, "loaded_at")) == {
        datetime(2026, 5, 1, 6, tzinfo=UTC)
    }
    preserved_rows = collect_rows(
        fixed_time_df, "order_id", "order_placed_at", "staged_at"
    )
    assert preserved_rows == collect_rows(
        staging_df, "order_id", "order_placed_at", "loaded_at"
    )
    start_time = datetime.now(UTC)
    (loaded_at,) = set(
        collect_values(steps.add_audit_time(spark, awkward_dir, at=None), "loaded_at")
    )
    assert start_time <= loaded_at <= datetime.now(UTC)
