"""Join and grouping helpers that avoid shuffling document text and mitigate skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from orderhouse.operators.skew import join_aggregate
from orderhouse.session import ScratchSpace

# Maximum number of 64-bit rows in the broadcast Bloom filter, regardless of input size.
_FILTER_ROWS = 1 << 17
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchTables(ScratchSpace):
    """Scratch tables for multi-step jobs. Materializing a step also cleans up its shuffle files."""

    def keep(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        # Don't override a value set explicitly on the session or by another running step.
        if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
            return super().keep(df)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(df)
        finally:
            conf.unset(_SHUFFLE_CLEANUP_CONF)


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide rows to a materialized lookup table that matches only a few of them.

    Supports inner, semi, left and anti joins. A fixed-size, single-hash Bloom filter lets rows that
    cannot match skip the shuffle. As it saturates, more rows are shuffled; the result is the same.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    slot = expr(f"pmod(shiftright({hash_expr}, 6), {_FILTER_ROWS})")
    bit_mask = expr(f"shiftleft(1L, int({hash_expr} & 63))")
    bloom_filter = lookup_df.groupBy(slot.alias("filter_slot")).agg(
        bit_or(bit_mask).alias("filter_bits")
    )
    probed_df = df.join(broadcast(bloom_filter), slot == col("filter_slot"), "left")
    may_match = coalesce("filter_bits", lit(0)).bitwiseAND(bit_mask) != 0

    joined_df = (
        probed_df.filter(may_match).select(*df.columns).join(lookup_df, list(keys), how)
    )
    if how in ("inner", "semi"):
        return joined_df
    unmatched_df = probed_df.filter(~may_match).select(*df.columns)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def exclude_keys(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is null or not in ``excluded_df``, a materialized one-column table."""
    packed_df = df.select(key.alias("key"), struct("*").alias("row"))
    return sparse_join(packed_df, excluded_df.toDF("key"), ["key"], "anti").select(
        "row.*"
    )


def salt_groups(
    df: DataFrame, keys: Sequence[str], id_col: str, weight: Column, target_weight: int
) -> DataFrame:
    """Salt each group by a hash of ``id_col`` into buckets of about ``target_weight`` or less.

    Adds the bucket count ``parts`` and the row's salt ``part``. ``df`` is scanned twice, so it
    should be materialized.
    """
    num_buckets = ceil(F.sum(weight) / target_weight).cast("int").alias("parts")
    sized_df = join_aggregate(df, df.groupBy(*keys).agg(num_buckets), keys)
    return sized_df.withColumn(
        "part", pmod(xxhash64(id_col, *keys), "parts").cast("int")
    )
