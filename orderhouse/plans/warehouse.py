"""Rebuild the warehouse from staging, or update it incrementally with stable surrogate keys."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StringType, StructField, StructType

from orderhouse.operators import constraints, repair, warehouse
from orderhouse.operators.keys import assign_row_keys
from orderhouse.operators.loads import distinct_dates
from orderhouse.operators.staging import add_audit_time
from orderhouse.session import materialize, run_concurrently
from orderhouse.sources.lake import CUSTOMERS, FACTS, RESTAURANTS, Lake
from orderhouse.sources.store import Snapshot, Table, TableFiles

log = logging.getLogger(__name__)

QUARANTINED_FACTS = Table(
    "quarantined_facts",
    StructType([*FACTS.schema, StructField("reasons", StringType())]),
)
_SURROGATE_KEYS = ("restaurant_key", "customer_key", "order_key")


def rebuild_warehouse(lake: Lake, staging: DataFrame) -> list[Row]:
    """Atomically replace both dimensions and the facts, unless the new data violates a constraint.

    Returns the violations. If there are any, the previous warehouse stays current. A null order
    id, the only violation that staging can introduce, is detected before any join or write.
    """
    lake.warehouse.create(RESTAURANTS, CUSTOMERS, FACTS)
    snapshot = lake.warehouse.snapshot()
    order_id_check = {
        FACTS.name: (
            warehouse.order_facts(staging),
            constraints.TableConstraints(["order_id"], []),
        )
    }
    if violations := _collect_violations(
        "rebuild", constraints.count_key_violations(order_id_check)
    ):
        return violations
    restaurants, customers = run_concurrently(
        lake.spark,
        lambda: _write_members(lake, RESTAURANTS, warehouse.dim_restaurant(staging)),
        lambda: _write_members(lake, CUSTOMERS, warehouse.dim_customer(staging)),
    )
    facts = _write_facts(
        lake,
        warehouse.facts_with_dimension_keys(
            staging, restaurants.read(), customers.read()
        ),
    )
    violations = _collect_violations(
        "rebuild",
        find_constraint_violations(restaurants.read(), customers.read(), facts.read()),
    )
    if not violations:
        snapshot.publish(restaurants, customers, facts)
    return violations


def repair_warehouse(lake: Lake) -> DataFrame:
    """Merge members that share a natural key, deduplicate facts, and quarantine unrepairable facts.

    Quarantined facts keep their old keys. All tables are published atomically if the constraints
    hold; otherwise this raises. Returns every fact with its ``copies``, ``status``, ``reasons``.
    """
    snapshot = lake.warehouse.snapshot()
    store = lake.warehouse

    def deduplicate_dimension(
        table: Table, entity: str
    ) -> tuple[DataFrame, TableFiles]:
        members = materialize(repair.add_surviving_keys(snapshot[table].read(), entity))
        survivors = members.filter(f"{entity}_key = new_{entity}_key").select(
            table.schema.names
        )
        return members, store.write(table, survivors)

    (restaurant_keys, restaurants), (customer_keys, customers), high_water_marks = (
        run_concurrently(
            lake.spark,
            lambda: deduplicate_dimension(RESTAURANTS, "restaurant"),
            lambda: deduplicate_dimension(CUSTOMERS, "customer"),
            lambda: _key_high_water_marks(snapshot),
        )
    )
    validated = repair.validate_facts(
        snapshot[FACTS].read(), restaurant_keys, customer_keys
    )
    validated = materialize(validated.hint("rebalance", FACTS.partition_by))
    remapped = repair.apply_surviving_keys(validated)
    valid_facts = remapped.filter("reasons IS NULL").select(FACTS.schema.names)
    invalid_facts = validated.filter("reasons IS NOT NULL").select(
        QUARANTINED_FACTS.schema.names
    )
    facts, quarantined = run_concurrently(
        lake.spark,
        lambda: store.write(FACTS, valid_facts, clustered=True),
        lambda: store.write(QUARANTINED_FACTS, invalid_facts),
    )
    if violations := _collect_violations(
        "repair",
        find_constraint_violations(restaurants.read(), customers.read(), facts.read()),
    ):
        raise ValueError(f"The warehouse cannot be repaired: {violations}")
    quarantined += snapshot[QUARANTINED_FACTS]
    snapshot.publish(
        restaurants, customers, facts, quarantined, progress=high_water_marks
    )
    return remapped.withColumn(
        "status", expr("if(reasons IS NULL, 'kept', 'quarantined')")
    )


def find_constraint_violations(
    restaurants: DataFrame, customers: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return one row per violated primary key, not-null or foreign key constraint."""
    tables = {
        RESTAURANTS.name: (restaurants, constraints.RESTAURANT_CONSTRAINTS),
        CUSTOMERS.name: (customers, constraints.CUSTOMER_CONSTRAINTS),
        FACTS.name: (facts, constraints.FACT_CONSTRAINTS),
    }
    checks = (
        constraints.count_key_violations(tables),
        constraints.count_foreign_key_violations(
            FACTS.name, facts, restaurants, "restaurant_key"
        ),
        constraints.count_foreign_key_violations(
            FACTS.name, facts, customers, "customer_key"
        ),
    )
    return reduce(DataFrame.unionByName, checks).filter("row_count > 0")


def upsert_dim_restaurant(lake: Lake, staging: DataFrame) -> DataFrame:
    """Update existing restaurants' labels and insert new ones. Returns all with their ``action``."""
    snapshot = lake.warehouse.snapshot()
    existing = snapshot[RESTAURANTS].read()
    labels = materialize(warehouse.restaurant_labels(staging))
    high_water_marks = _key_high_water_marks(snapshot)
    new_members = warehouse.find_new_members(
        labels, existing, "restaurant_key", high_water_marks["restaurant_key"]
    )
    updated, inserted = run_concurrently(
        lake.spark,
        lambda: lake.warehouse.write(
            RESTAURANTS, warehouse.update_restaurant_labels(existing, labels)
        ),
        lambda: _write_members(lake, RESTAURANTS, new_members),
    )
    snapshot.publish(updated + inserted, progress=high_water_marks)
    return warehouse.classify_restaurant_changes(existing, (updated + inserted).read())


def upsert_dim_customer(lake: Lake, staging: DataFrame) -> DataFrame:
    """Insert new customers without rewriting existing ones. Returns all with an ``inserted`` flag."""
    snapshot = lake.warehouse.snapshot()
    existing = snapshot[CUSTOMERS].read()
    incoming = warehouse.customer_ids(staging)
    high_water_marks = _key_high_water_marks(snapshot)
    new_members = warehouse.find_new_members(
        incoming, existing, "customer_key", high_water_marks["customer_key"]
    )
    inserted = _write_members(lake, CUSTOMERS, new_members)
    snapshot.publish(snapshot[CUSTOMERS] + inserted, progress=high_water_marks)
    return (
        existing.withColumn("old_key", col("customer_key"))
        .unionByName(inserted.read(), allowMissingColumns=True)
        .selectExpr(
            "customer_key", "old_key", "customer_id", "old_key IS NULL AS inserted"
        )
    )


def merge_fact_orders(
    lake: Lake, staging: DataFrame, cleared: Iterable[date] = ()
) -> DataFrame:
    """Overwrite the fact partitions of the staged load dates, and insert missing dimension members.

    Other partitions and existing dimension files are untouched, so write volume scales with the
    staged loads rather than with history. Facts for ``cleared`` dates are deleted even if staging
    has no rows for them. Returns all facts; retained facts have an ``old_key``.
    """
    snapshot = lake.warehouse.snapshot()
    high_water_marks = _key_high_water_marks(snapshot)

    def append_new_members(table: Table, incoming: DataFrame, key: str) -> TableFiles:
        new_members = warehouse.find_new_members(
            incoming, snapshot[table].read(), key, high_water_marks[key]
        )
        return snapshot[table] + _write_members(lake, table, new_members)

    restaurants, customers, staged_dates = run_concurrently(
        lake.spark,
        lambda: append_new_members(
            RESTAURANTS, warehouse.restaurant_labels(staging), "restaurant_key"
        ),
        lambda: append_new_members(
            CUSTOMERS, warehouse.customer_ids(staging), "customer_key"
        ),
        lambda: distinct_dates(staging, "load_date"),
    )
    new_facts = warehouse.facts_with_dimension_keys(
        staging,
        warehouse.min_surrogate_keys(restaurants.read(), "restaurant_key"),
        warehouse.min_surrogate_keys(customers.read(), "customer_key"),
    )
    retained_files = snapshot[FACTS].without(staged_dates.union(cleared))
    facts = retained_files + _write_facts(
        lake, new_facts, high_water_marks["order_key"]
    )
    snapshot.publish(restaurants, customers, facts, progress=high_water_marks)
    old_key = when(col("order_key") <= high_water_marks["order_key"], col("order_key"))
    return facts.read().withColumn("old_key", old_key)


def _collect_violations(job_name: str, violation_counts: DataFrame) -> list[Row]:
    violations = violation_counts.filter("row_count > 0").collect()
    for violation in violations:
        log.error(
            "The %s was refused: %s.%s breaks %s on %d rows", job_name, *violation
        )
    return violations


def _key_high_water_marks(snapshot: Snapshot) -> dict[str, int]:
    """Return the high-water mark of each surrogate key, to be published as the job's progress.

    Only folders written since the previous scan are read. Keys of orphaned facts are included:
    reusing one for a new dimension member would attribute those orders to it.
    """
    last_scanned = snapshot.store.snapshot(snapshot.progress.get("keys_scanned_at", 0))
    new_rows = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            (snapshot[table] - last_scanned[table]).read()
            for table in (RESTAURANTS, CUSTOMERS, FACTS)
        ),
    )
    max_keys = new_rows.agg(*(F.max(key).alias(key) for key in _SURROGATE_KEYS)).first()
    high_water_marks = {
        key: max(max_keys[key] or 0, snapshot.progress.get(key, 0))
        for key in _SURROGATE_KEYS
    }
    return high_water_marks | {"keys_scanned_at": snapshot.version}


def _write_members(lake: Lake, table: Table, members: DataFrame) -> TableFiles:
    return lake.warehouse.write(table, add_audit_time(members, "created_at"))


def _write_facts(lake: Lake, new_facts: DataFrame, key_offset: int = 0) -> TableFiles:
    clustered = new_facts.hint("rebalance", FACTS.partition_by)
    facts = add_audit_time(
        assign_row_keys(clustered, "order_key", key_offset), "loaded_at"
    )
    return lake.warehouse.write(
        FACTS, facts.selectExpr(*FACTS.schema.names), clustered=True
    )
