"""Build the star schema from staging: two dimensions and the order fact table.

Both dimensions grow with the data, so every join to one goes through ``skew.join_dimension``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from orderhouse.operators.keys import assign_row_keys, assign_surrogate_keys
from orderhouse.operators.skew import HotKeys, join_dimension, find_unmatched_keys
from orderhouse.schema import FACT_COLUMN_RENAMES, FACT_SCHEMA, RESTAURANT_LABELS

_DETAIL_COLUMNS = (
    "order_key",
    "order_id",
    "order_date",
    "order_hour",
    "restaurant_id",
    *RESTAURANT_LABELS,
    "customer_id",
    "order_status",
    "delivery_partner",
    "distance_km",
    "total_amount",
    "rating",
    "kpt_duration_minutes",
    "rider_wait_time_minutes",
)
_NATURAL_KEYS = {"restaurant_key": "restaurant_id", "customer_key": "customer_id"}


def rows_with_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows where all key columns are non-null. An empty string is a valid key."""
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def add_date_and_hour(df: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``order_hour`` from the wall-clock time in ``order_placed_at``."""
    return df.selectExpr(
        "*",
        "date(order_placed_at) AS order_date",
        "hour(order_placed_at) AS order_hour",
    )


def order_facts(staging: DataFrame) -> DataFrame:
    """Return staged rows that have both natural keys, with fact column names but no surrogate keys.

    Each row matches exactly one member of each dimension, so reports that need no surrogate
    key can start here and skip both joins.
    """
    eligible = rows_with_key(staging, "restaurant_id", "customer_id")
    return add_date_and_hour(eligible).withColumnsRenamed(FACT_COLUMN_RENAMES)


def restaurant_labels(staging: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the maximum name, subzone and city per restaurant. They may come from different rows.

    Spark uses a sort aggregate for ``max`` on strings, so deduplicate with a hash aggregate first.
    """
    keys = ("restaurant_id", *extra_keys)
    distinct_labels = (
        rows_with_key(staging, "restaurant_id")
        .select(*keys, *RESTAURANT_LABELS)
        .distinct()
    )
    grouped = distinct_labels.repartition(*keys).groupBy(*keys)
    return grouped.agg(*(F.max(label).alias(label) for label in RESTAURANT_LABELS))


def customer_ids(staging: DataFrame) -> DataFrame:
    """Return the distinct non-null customer ids in staging."""
    return rows_with_key(staging, "customer_id").select("customer_id").distinct()


def dim_restaurant(staging: DataFrame) -> DataFrame:
    """Build the restaurant dimension, with one row and surrogate key per restaurant id."""
    return assign_surrogate_keys(
        restaurant_labels(staging), "restaurant_key", "restaurant_id"
    )


def dim_customer(staging: DataFrame) -> DataFrame:
    """Build the customer dimension, with one row and surrogate key per customer id."""
    return assign_surrogate_keys(customer_ids(staging), "customer_key", "customer_id")


def find_new_members(
    incoming: DataFrame, dimension: DataFrame, key: str, key_offset: int
) -> DataFrame:
    """Return incoming members missing from a dimension, with surrogate keys above ``key_offset``."""
    natural_key = _NATURAL_KEYS[key]
    unmatched = find_unmatched_keys(incoming, dimension, natural_key)
    return assign_surrogate_keys(unmatched, key, natural_key, key_offset)


def min_surrogate_keys(dimension: DataFrame, key: str) -> DataFrame:
    """Return the lowest surrogate key per natural key, so duplicates cannot fan out a fact join."""
    return dimension.groupBy(_NATURAL_KEYS[key]).agg(F.min(key).alias(key))


def update_restaurant_labels(restaurants: DataFrame, labels: DataFrame) -> DataFrame:
    """Overwrite the labels of restaurants found in ``labels``, even where the new value is null."""
    updates = labels.select("restaurant_id", _labels_struct().alias("fresh"))
    return (
        join_dimension(restaurants, updates, "restaurant_id", "left")
        .withColumn("fresh", coalesce("fresh", _labels_struct()))
        .select("restaurant_key", "restaurant_id", "fresh.*", "created_at")
    )


def classify_restaurant_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each member of ``after`` as ``inserted``, ``updated`` or ``unchanged``."""
    previous = before.select(
        col("restaurant_key").alias("old_key"), _labels_struct().alias("old_labels")
    )
    action = (
        when(col("old_key").isNull(), "inserted")
        .when(col("old_labels") == _labels_struct(), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, expr("restaurant_key = old_key"), "left").select(
        "restaurant_key",
        "old_key",
        "restaurant_id",
        *RESTAURANT_LABELS,
        action.alias("action"),
    )


def lookup_restaurant_key(
    df: DataFrame, restaurants: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``restaurant_key``, dropping rows with a null or unmatched restaurant id."""
    keys = restaurants.select("restaurant_id", "restaurant_key")
    return join_dimension(df, keys, "restaurant_id", hot=hot_keys)


def lookup_customer_key(
    df: DataFrame, customers: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``customer_key``, dropping rows with a null or unmatched customer id."""
    return join_dimension(
        df, customers.select("customer_id", "customer_key"), "customer_id", hot=hot_keys
    )


def project_fact(df: DataFrame) -> DataFrame:
    """Select the available fact columns in schema order, each natural key after its surrogate key."""
    column_order = (
        name for key in FACT_SCHEMA.names for name in (key, _NATURAL_KEYS.get(key))
    )
    available_columns = set(df.columns)
    return df.selectExpr(*(name for name in column_order if name in available_columns))


def facts_with_dimension_keys(
    staging: DataFrame, restaurants: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build fact rows from staging with both dimension keys, but no ``order_key`` yet."""
    hot_keys = HotKeys(staging, *_NATURAL_KEYS.values())
    with_restaurant = lookup_restaurant_key(order_facts(staging), restaurants, hot_keys)
    return project_fact(lookup_customer_key(with_restaurant, customers, hot_keys))


def fact_orders(
    staging: DataFrame, restaurants: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one keyed fact per staged row that has both ids, keeping duplicates and all statuses."""
    return assign_row_keys(
        facts_with_dimension_keys(staging, restaurants, customers), "order_key"
    )


def join_restaurant_labels(
    facts: DataFrame, restaurants: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the restaurant id and labels to each fact, dropping facts with no matching restaurant."""
    attributes = restaurants.select(
        "restaurant_key", "restaurant_id", *RESTAURANT_LABELS
    )
    return join_dimension(facts, attributes, "restaurant_key", hot=hot_keys)


def join_natural_keys(
    facts: DataFrame, restaurants: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add both natural keys to each fact, null where the surrogate key has no match."""
    joined = facts
    hot_keys = HotKeys(facts, *_NATURAL_KEYS)
    for key, dimension in (
        ("restaurant_key", restaurants),
        ("customer_key", customers),
    ):
        joined = join_dimension(
            joined, dimension.select(key, _NATURAL_KEYS[key]), key, "left", hot_keys
        )
    return joined


def order_details(
    facts: DataFrame, restaurants: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join facts to their restaurant and customer attributes for drill-down."""
    customer_keys = customers.select("customer_key", "customer_id")
    hot_keys = HotKeys(facts, *_NATURAL_KEYS)
    details = join_dimension(
        join_restaurant_labels(facts, restaurants, hot_keys),
        customer_keys,
        "customer_key",
        hot=hot_keys,
    )
    return details.select(*_DETAIL_COLUMNS)


def restaurant_totals(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return the fact count, distinct customers and revenue of every restaurant in the dimension."""
    totals = facts.groupBy("restaurant_key").agg(
        count("*").alias("fact_rows"),
        count_distinct("customer_key").alias("customers"),
        F.sum("total_amount").alias("revenue"),
    )
    joined = restaurants.join(totals, "restaurant_key", "left").drop(
        "restaurant_key", "created_at"
    )
    return joined.fillna({"fact_rows": 0, "customers": 0})


def restaurant_history(staging: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each restaurant's labels, by load date.

    The window functions run over one row per restaurant and load date, regardless of order volume.
    """
    window = Window.partitionBy("restaurant_id").orderBy("load_date")
    is_changed = ~lag(_labels_struct()).over(window).eqNullSafe(_labels_struct())
    return (
        restaurant_labels(staging, "load_date")
        .withColumn("changed", is_changed)
        .filter("changed")
        .select(
            "restaurant_id",
            row_number().over(window).alias("version"),
            *RESTAURANT_LABELS,
            col("load_date").alias("valid_from"),
            lead("load_date").over(window).alias("valid_to"),
        )
    )


def _labels_struct() -> Column:
    return struct(*RESTAURANT_LABELS)
