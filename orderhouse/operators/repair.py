"""Repair key and not-null violations in a warehouse whose files enforced no constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, nullif, when

from orderhouse.operators.skew import HotKeys, join_aggregate, join_dimension

# Maps each required fact column to the column that holds its value after key remapping.
_REQUIRED_COLUMNS = {
    "order_id": "order_id",
    "restaurant_key": "new_restaurant_key",
    "customer_key": "new_customer_key",
}


def add_surviving_keys(dimension: DataFrame, entity: str) -> DataFrame:
    """Add ``new_<entity>_key``, the highest surrogate key for the row's natural key."""
    max_key = F.max(f"{entity}_key").alias(f"new_{entity}_key")
    return join_aggregate(
        dimension, dimension.groupBy(f"{entity}_id").agg(max_key), [f"{entity}_id"]
    )


def validate_facts(
    facts: DataFrame, restaurants: DataFrame, customers: DataFrame
) -> DataFrame:
    """Deduplicate facts and add a ``copies`` count, surviving keys and rejection ``reasons``.

    The dimensions must come from ``add_surviving_keys``. Conflicting facts with the same order key
    are left for the audit to reject, since there is no way to tell which one is correct.
    """
    hot_keys = HotKeys(facts, "restaurant_key", "customer_key")
    deduped = facts.groupBy(facts.columns).agg(count("*").alias("copies"))
    for key, dimension in (
        ("restaurant_key", restaurants),
        ("customer_key", customers),
    ):
        deduped = join_dimension(
            deduped, dimension.select(key, f"new_{key}"), key, "left", hot_keys
        )
    missing = (
        when(col(column).isNull(), name) for name, column in _REQUIRED_COLUMNS.items()
    )
    return deduped.withColumn("reasons", nullif(concat_ws(",", *missing), lit("")))


def apply_surviving_keys(validated: DataFrame) -> DataFrame:
    """Remap validated facts to their surviving restaurant and customer keys."""
    return validated.withColumns(
        {name: col(column) for name, column in _REQUIRED_COLUMNS.items()}
    )
