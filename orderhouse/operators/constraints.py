"""Checks for the warehouse's key and not-null constraints, which file storage does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from orderhouse.operators.skew import join_dimension, find_unmatched_keys


@dataclass(frozen=True)
class TableConstraints:
    """The not-null and unique column constraints of a table."""

    not_null: Sequence[str]
    unique: Sequence[str]


RESTAURANT_CONSTRAINTS = TableConstraints(
    not_null=("restaurant_key", "restaurant_id"),
    unique=("restaurant_key", "restaurant_id"),
)
CUSTOMER_CONSTRAINTS = TableConstraints(
    not_null=("customer_key", "customer_id"), unique=("customer_key", "customer_id")
)
FACT_CONSTRAINTS = TableConstraints(
    not_null=("order_key", "order_id", "restaurant_key", "customer_key"),
    unique=("order_key",),
)


def count_key_violations(
    tables: Mapping[str, tuple[DataFrame, TableConstraints]],
) -> DataFrame:
    """Count constraint violations per table, column and rule, scanning each table once."""
    counts = (
        _count_table_violations(name, df, constraints)
        for name, (df, constraints) in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def find_orphan_facts(
    facts: DataFrame, restaurants: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per fact and dimension where the foreign key is null or unmatched."""
    orphans = (
        join_dimension(
            facts, dimension.select(f"{name}_key"), f"{name}_key", "left_anti"
        ).selectExpr(
            "order_key",
            "order_id",
            "load_date",
            f"'{name}' AS dimension",
            f"{name}_key AS missing_key",
        )
        for name, dimension in (("restaurant", restaurants), ("customer", customers))
    )
    return reduce(DataFrame.unionByName, orphans)


def count_foreign_key_violations(
    table_name: str, facts: DataFrame, dimension: DataFrame, foreign_key: str
) -> DataFrame:
    """Count orphan facts for a foreign key, as one row in the ``count_key_violations`` schema.

    Facts are pre-aggregated by key, so the join processes each key once.
    """
    unmatched = find_unmatched_keys(
        facts.groupBy(foreign_key).count(), dimension, foreign_key
    )
    return unmatched.selectExpr(
        f"'{table_name}' AS table_name",
        f"'{foreign_key}' AS column_name",
        "'foreign_key' AS rule",
        "coalesce(sum(count), 0) AS row_count",
    )


def _count_table_violations(
    table_name: str, df: DataFrame, constraints: TableConstraints
) -> DataFrame:
    checks = [
        (column, "not_null", f"count(*) - count({column})")
        for column in constraints.not_null
    ]
    checks += [
        (column, "unique", f"count({column}) - count(DISTINCT {column})")
        for column in constraints.unique
    ]
    checks_sql = ", ".join(
        f"struct('{column}' AS column_name, '{rule}' AS rule, {count_sql} AS row_count)"
        for column, rule, count_sql in checks
    )
    counts = df.selectExpr(f"array({checks_sql}) AS findings")
    return counts.select(lit(table_name).alias("table_name"), inline("findings"))
