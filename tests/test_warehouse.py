"""Rebuilding and merging keep the star schema consistent."""

import pytest

from orderhouse.operators import warehouse
from orderhouse.plans import layers, marts
from orderhouse.plans import warehouse as jobs
from orderhouse.queries import warehouse as queries
from orderhouse.schema import FACT_SCHEMA
from orderhouse.sources.lake import FACTS
from orderhouse.sources.tables import read_table
from tests.support import (
    DAY_1,
    DAY_2,
    collect_rows,
    create_staged_df,
    stopped_before_publishing,
    collect_values,
)

OTHER_ORDER = {
    "order_id": "O2",
    "restaurant_id": "R2",
    "customer_id": "C2",
    "load_date": DAY_2,
}


@pytest.fixture
def built(spark, lake):
    """Return a lake whose warehouse contains one order."""
    assert jobs.rebuild_warehouse(lake, create_staged_df(spark, {"city": "Avon"})) == []
    return lake


def collect_fact_orders(lake):
    facts_df = warehouse.join_natural_keys(
        lake.facts(), lake.restaurants(), lake.customers()
    )
    return collect_rows(facts_df, "order_id", "restaurant_id", "customer_id")


def test_fact_foreign_keys_match_dimensions(spark, awkward_dir):
    facts_df = queries.fact_orders(spark, awkward_dir)
    for name, dimension_df in (
        ("restaurant", queries.dim_restaurant(spark, awkward_dir)),
        ("customer", queries.dim_customer(spark, awkward_dir)),
    ):
        key_columns = (f"{name}_key", f"{name}_id")
        assert set(collect_rows(facts_df, *key_columns)) <= set(
            collect_rows(dimension_df, *key_columns)
        )


def test_rebuild_writes_all_fact_columns_and_audit_timestamps(spark, built):
    stored_df = spark.read.parquet(*built.facts().inputFiles())
    assert set(stored_df.columns) | {"load_date"} == set(FACT_SCHEMA.names)
    assert all(collect_values(stored_df, "loaded_at"))
    assert all(collect_values(built.restaurants(), "created_at"))
    assert all(collect_values(built.customers(), "created_at"))


def test_fact_with_null_order_id_aborts_rebuild(spark, built):
    violations = jobs.rebuild_warehouse(
        built, create_staged_df(spark, OTHER_ORDER, {"order_id": None})
    )
    assert [tuple(row) for row in violations] == [
        ("fact_orders", "order_id", "not_null", 1)
    ]
    assert collect_fact_orders(built) == [("O1", "R1", "C1")]


def test_interrupted_rebuild_changes_nothing_and_can_be_retried(spark, built):
    staging_df = create_staged_df(
        spark, OTHER_ORDER, {"order_id": None, "customer_id": None}
    )
    with stopped_before_publishing():
        jobs.rebuild_warehouse(built, staging_df)
    assert collect_fact_orders(built) == [("O1", "R1", "C1")]
    assert jobs.rebuild_warehouse(built, staging_df) == []
    assert collect_fact_orders(built) == [("O2", "R2", "C2")]


def test_detects_all_constraint_violation_types(spark, awkward_dir):
    table_names = ("wh_restaurants", "wh_customers", "wh_orders")
    violations_df = jobs.find_constraint_violations(
        *(read_table(spark, awkward_dir, name) for name in table_names)
    )
    assert set(collect_rows(violations_df, "column_name", "rule")) >= {
        ("restaurant_id", "unique"),
        ("customer_id", "unique"),
        ("order_key", "unique"),
        ("restaurant_key", "not_null"),
        ("restaurant_key", "foreign_key"),
        ("customer_key", "foreign_key"),
    }


def test_upserts_preserve_keys_and_timestamps_and_are_idempotent(spark, built):
    original_restaurants = collect_rows(
        built.restaurants(), "restaurant_key", "created_at"
    )
    original_customers = collect_rows(built.customers(), "customer_key", "created_at")
    staging_df = create_staged_df(spark, {"city": "Brook"}, OTHER_ORDER)
    for expected_actions, expected_inserts in (
        (["inserted", "updated"], 1),
        (["unchanged", "unchanged"], 0),
    ):
        assert (
            collect_values(jobs.upsert_dim_restaurant(built, staging_df), "action")
            == expected_actions
        )
        assert (
            sum(collect_values(jobs.upsert_dim_customer(built, staging_df), "inserted"))
            == expected_inserts
        )
    assert (
        collect_rows(built.restaurants(), "restaurant_key", "created_at")[:1]
        == original_restaurants
    )
    assert (
        collect_rows(built.customers(), "customer_key", "created_at")[:1]
        == original_customers
    )
    assert collect_fact_orders(built) == [("O1", "R1", "C1")]


def test_merge_is_idempotent_and_preserves_other_partitions(spark, built):
    files_before = built.warehouse.snapshot()[FACTS]
    for _ in range(2):
        jobs.merge_fact_orders(
            built, create_staged_df(spark, OTHER_ORDER, {"load_date": DAY_2})
        )
        assert collect_fact_orders(built) == [
            ("O1", "R1", "C1"),
            ("O1", "R1", "C1"),
            ("O2", "R2", "C2"),
        ]
    assert built.warehouse.snapshot()[FACTS].only([DAY_1]) == files_before
    assert jobs.find_constraint_violations(
        built.restaurants(), built.customers(), built.facts()
    ).isEmpty()


def test_surrogate_key_of_deleted_fact_is_not_reused(spark, built):
    used_keys = collect_values(built.facts(), "order_key")
    for _ in range(2):
        jobs.merge_fact_orders(built, create_staged_df(spark), cleared=[DAY_1])
        used_keys += collect_values(
            jobs.merge_fact_orders(built, create_staged_df(spark, {})), "order_key"
        )
    assert len(set(used_keys)) == 3


def test_merge_deletes_partition_only_when_marked_cleared(spark, built):
    assert jobs.merge_fact_orders(built, create_staged_df(spark)).count() == 1
    assert (
        jobs.merge_fact_orders(built, create_staged_df(spark), cleared=[DAY_1]).count()
        == 0
    )


def test_new_dimension_row_does_not_reuse_orphaned_foreign_key(spark, built):
    layers.import_warehouse(built, restaurants=built.restaurants().limit(0))
    jobs.merge_fact_orders(
        built, create_staged_df(spark, {"order_id": "O2", "load_date": DAY_2})
    )
    assert collect_fact_orders(built) == [("O1", None, "C1"), ("O2", "R1", "C1")]


def test_published_views_reflect_later_rebuild(spark, catalog_lake):
    marts.publish_marts(catalog_lake)
    assert collect_values(marts.mart_totals(catalog_lake), "total_orders") == [0] * 4
    jobs.rebuild_warehouse(catalog_lake, create_staged_df(spark, {}, OTHER_ORDER))
    assert collect_values(marts.mart_totals(catalog_lake), "total_orders") == [2] * 4
