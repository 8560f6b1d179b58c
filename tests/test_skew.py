"""Skew-resistant operators match their naive equivalents and spread hot keys across partitions."""

import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, spark_partition_id
from pyspark.sql.types import StructType

from orderhouse.models import recommend
from orderhouse.operators import graphs, menu, skew
from orderhouse.session import ScratchSpace
from tests.support import (
    NOON,
    create_df,
    get_physical_plan,
    collect_rows,
    collect_values,
)


def table(spark, schema_ddl, rows):
    schema = StructType.fromDDL(schema_ddl)
    return create_df(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def test_cumulative_value_counts_match_brute_force(spark):
    rng = random.Random(0)
    scales = [0, 1, 100, 10**6, 10**19]
    rows = [
        (
            rng.choice([None, "a"]),
            Decimal(rng.choice(scales) * sign + rng.randrange(-9, 9)) / 100,
        )
        for sign in rng.choices([1, -1], k=600)
    ]
    result_df = skew.cumulative_value_counts(
        table(spark, "g string, v decimal(22,2)", rows), ["g"], "v"
    )
    expected = set()
    for group, value in rows:
        values = [other for other_group, other in rows if other_group == group]
        count_below = sum(other < value for other in values)
        expected.add((group, value, count_below, values.count(value), len(values)))
    assert set(collect_rows(result_df)) == expected
    assert result_df.count() == len(expected)


def test_row_numbers_are_consecutive_and_ordered_by_count(spark):
    members_df = spark.range(5000).selectExpr(
        "id % 2 AS g", "id % 7 AS n", "id AS member"
    )
    numbered_rows = collect_rows(
        skew.add_row_number_by_count(members_df, ["g"], "n", "member"),
        "g",
        "position",
        "n",
    )
    for group in (numbered_rows[:2500], numbered_rows[2500:]):
        assert [position for _, position, _ in group] == list(range(1, 2501))
        assert [n for *_, n in group] == sorted((n for *_, n in group), reverse=True)


def test_add_previous_value_matches_window_lag(spark):
    rng = random.Random(0)
    rows = {
        (
            rng.choice("ab"),
            NOON + timedelta(seconds=20 * rng.randrange(60)),
            rng.choice("uvwxyz"),
        )
        for _ in range(200)
    }
    visits_df = table(spark, "k string, t timestamp_ntz, v string", rows)
    key_window = Window.partitionBy("k").orderBy("t", "v")
    expected_df = visits_df.withColumn("previous", lag("v").over(key_window))
    assert collect_rows(
        skew.add_previous_value(visits_df, "k", "t", "v")
    ) == collect_rows(expected_df)


@pytest.mark.parametrize(
    ("day", "shuffled"), [("id div 100", False), ("id % 64", True)]
)
def test_cluster_by_date_shuffles_only_when_partitions_mix_dates(spark, day, shuffled):
    num_partitions = 8 * spark.sparkContext.defaultParallelism
    df = spark.range(0, 100 * num_partitions, numPartitions=num_partitions)
    df = df.selectExpr(f"date_from_unix_date({day}) AS load_date")
    assert ("Exchange" in get_physical_plan(skew.cluster_by_date(df))) == shuffled


@pytest.fixture
def orders(spark, settings):
    """Disable auto-broadcast and return skewed orders: 1/3 share a key, 1/6 have a null key."""
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id END"
    return spark.range(0, 30_000, numPartitions=20).selectExpr(
        f"{key_expr} AS k", "xxhash64(id) AS o"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_join_dimension_salts_hot_keys_without_aqe(spark, settings, orders, how):
    settings({"spark.sql.adaptive.enabled": "false"})
    dimension_df = spark.range(20_000).selectExpr("id AS k", "-id AS member")
    joined_df = skew.join_dimension(orders, dimension_df, "k", how)
    assert collect_rows(joined_df) == collect_rows(orders.join(dimension_df, "k", how))
    partition_sizes = Counter(
        collect_values(joined_df.withColumn("task", spark_partition_id()), "task")
    )
    assert max(partition_sizes.values()) < 30_000 / 8


def test_join_aggregate_supports_aqe_skew_join(settings, orders):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )
    joined_df = skew.join_aggregate(orders, orders.groupBy("k").count(), ["k"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_find_unmatched_keys_joins_after_aggregation(spark):
    counts_df = spark.range(100).groupBy(expr("nullif(id % 4, 3) AS k")).count()
    unmatched_df = skew.find_unmatched_keys(
        counts_df, spark.range(4).selectExpr("id % 2 AS k"), "k"
    )
    assert get_physical_plan(unmatched_df).index("Join") < get_physical_plan(
        unmatched_df
    ).index("Aggregate")
    assert collect_rows(unmatched_df) == [(None, 25), (2, 25)]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_df = spark.range(300).selectExpr(
        "'c' || id AS node", "'c' || (id + 1) AS other"
    )
    star_df = spark.range(1, 2000).selectExpr("'s' || id AS node", "'s0' AS other")
    cycle_df = spark.range(3).selectExpr(
        "'r' || id AS node", "'r' || (id + 1) % 3 AS other"
    )
    components_df = graphs.connected_components(chain_df.union(star_df).union(cycle_df))
    assert collect_values(components_df.groupBy("component").count(), "count") == [
        3,
        301,
        2000,
    ]


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_single_audience_and_long_history_do_not_skew_partitions(
    spark, settings, orders
):
    settings({"spark.sql.adaptive.enabled": "false"})
    audiences_df = spark.range(10_000).selectExpr(
        "id AS customer_id",
        "if(id = 0, 19995, 1) AS tried",
        "0 AS reach",
        "0L AS audience",
    )
    rankings_df = spark.range(1, 20_001).selectExpr(
        "0L audience", "id position", "id restaurant_id"
    )
    top_restaurants_df = recommend._get_top_restaurants(audiences_df, rankings_df, 5)
    assert top_restaurants_df.count() == 79_994
    assert get_max_partition_size(top_restaurants_df) < 79_994 / 15


def test_item_in_every_basket_does_not_skew_partitions(spark, settings, monkeypatch):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "12"}
    )
    side_items_sql = ", ".join(
        f"'1 x Side ' || pmod(hash(id, {seed}), 30)" for seed in range(3)
    )
    staging_df = spark.range(6000).selectExpr(
        "string(id) AS order_id",
        f"concat_ws(', ', '1 x Bread', {side_items_sql}) AS items_in_order",
    )
    max_partition_fractions = []
    original_keep = ScratchSpace.keep

    def keep_spy(scratch, df):
        if "rest" in df.columns:
            max_partition_fractions.append(get_max_partition_size(df) / df.count())
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchSpace, "keep", keep_spy)
    assert (
        collect_values(menu.frequent_item_sets(staging_df, one_in=20), "set_size")
        == [2] * 30
    )
    assert max(max_partition_fractions) < 1 / 8
