"""Joins, ranking, window operations and write layouts that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    last,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from orderhouse.functions.clock import time_slot

# Maximum number of keys to salt. Adaptive query execution (AQE) splits any less skewed keys.
_MAX_HOT_KEYS = 1000
# Values are ranked in log-scale buckets about 0.1% wide. Any numeric type needs under 200,000.
_BUCKETS_PER_LOG_UNIT = 1024
# Number of salt buckets used to distribute tied rows across window partitions.
_TIE_SALT_BUCKETS = 1024
# Rebalance before writing if scan tasks would each write more than this many date partitions.
_FILES_PER_TASK = 2


class HotKeys:
    """Detects key values frequent enough to overload a task, across several columns.

    Detection runs lazily, in a single pass over the key columns, when a join first needs it.
    """

    def __init__(self, df: DataFrame, *keys: str) -> None:
        self._rows, self._keys = df, list(keys)

    @cached_property
    def by_key(self) -> dict[str, list]:
        min_support = max(
            1 / (4 * _num_shuffle_partitions(self._rows)), 1 / _MAX_HOT_KEYS
        )
        return dict(
            zip(self._keys, self._rows.freqItems(self._keys, min_support).first())
        )


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a stored dimension of any size that has one row per ``key``.

    Spark broadcasts the dimension if it is under the session's broadcast threshold. Otherwise
    the ``hot`` keys (detected from ``df`` by default) are salted and their dimension rows are
    replicated for each salt value.
    """
    if _fits_broadcast(dimension):
        return df.join(dimension, key, how)
    num_salts = _num_shuffle_partitions(df)
    is_hot = col(key).isNull() | col(key).isin((hot or HotKeys(df, key)).by_key[key])
    # Salt by partition id because, unlike a random number, it is stable across task retries.
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted_dimension = dimension.withColumn("salt", all_salts)
    return (
        df.withColumn("salt", salt)
        .join(salted_dimension, [key, "salt"], how)
        .drop("salt")
    )


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Lazily join ``df`` to an aggregate with one row per key, using null-safe equality.

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate on the
    join key does not, because Spark reuses its partitioning. A null-safe comparison hashes
    differently, which forces a reshuffle of the smaller side and enables the split.
    """
    key_aliases = {key: f"attached_{key}" for key in on}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = df.join(
        aggregate.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def find_unmatched_keys(
    aggregate: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return the rows of ``aggregate`` whose ``key`` has no match in the dimension.

    Uses a left join and a null filter because Catalyst may push an anti join below the aggregate,
    where it would process every row of a hot key. Outer joins are not pushed down.
    """
    dimension_keys = dimension.select(key).distinct().withColumn("is_known", lit(True))
    return (
        aggregate.join(dimension_keys, key, "left")
        .filter("is_known IS NULL")
        .drop("is_known")
    )


def cluster_by_date(df: DataFrame, date_column: str = "load_date") -> DataFrame:
    """Cluster a file scan for a write partitioned by ``date_column``, shuffling only if needed.

    Input is usually already clustered by load, which is checked by reading only the date column.
    It is rebalanced if dates are so interleaved that each task would write many small files, or
    if the scan has too few tasks to keep the cluster busy.
    """
    task_dates = df.select(spark_partition_id().alias("task"), date_column).distinct()
    num_files, num_tasks, num_dates = task_dates.selectExpr(
        "count(*)",
        "approx_count_distinct(task)",
        f"approx_count_distinct({date_column})",
    ).first()
    has_enough_tasks = 2 * num_tasks >= df.sparkSession.sparkContext.defaultParallelism
    if has_enough_tasks and num_files <= _FILES_PER_TASK * (num_tasks + num_dates):
        return df
    return df.hint("rebalance", date_column)


def cumulative_value_counts(
    df: DataFrame, group_keys: Sequence[str], column: str
) -> DataFrame:
    """Compute ``rows_below``, ``rows_at`` and ``group_rows`` per group and non-null numeric value.

    These give exact ranks and percentiles without sorting a whole group in one task. Equal values
    are pre-aggregated before the shuffle, running totals are computed within narrow value buckets,
    and only the bucket sizes are summed across the group.
    """
    bucket = expr(
        f"int(sign({column}) * floor(log1p(abs({column})) * {_BUCKETS_PER_LOG_UNIT}))"
    )
    value_counts = df.groupBy(*group_keys, column).agg(count("*").alias("rows_at"))
    value_counts = value_counts.withColumn("band", bucket)

    group_window = Window.partitionBy(*group_keys)
    buckets = value_counts.groupBy(*group_keys, "band").agg(
        F.sum("rows_at").alias("size")
    )
    buckets = buckets.select(
        *group_keys,
        "band",
        (F.sum("size").over(group_window.orderBy("band")) - col("size")).alias(
            "lower_bands"
        ),
        F.sum("size").over(group_window).alias("group_rows"),
    )
    running_total = F.sum("rows_at").over(
        Window.partitionBy(*group_keys, "band").orderBy(column)
    )
    cumulative_counts = value_counts.withColumn("up_to_value", running_total)
    return join_aggregate(cumulative_counts, buckets, [*group_keys, "band"]).selectExpr(
        *group_keys,
        column,
        "lower_bands + up_to_value - rows_at AS rows_below",
        "rows_at",
        "group_rows",
    )


def add_row_number_by_count(
    df: DataFrame, group_keys: Sequence[str], count_column: str, tiebreaker: str
) -> DataFrame:
    """Add ``position``, a 1-based row number within each group by descending ``count_column``.

    Ties are broken in an arbitrary but deterministic order based on the ``tiebreaker`` column.
    """
    salt = f"pmod(xxhash64({tiebreaker}), {_TIE_SALT_BUCKETS})"
    salted = df.withColumn(
        "grade", expr(f"-({count_column} * {_TIE_SALT_BUCKETS} + {salt})")
    )
    offsets = cumulative_value_counts(salted, group_keys, "grade").select(
        *group_keys, "grade", "rows_below"
    )
    local_rank = row_number().over(
        Window.partitionBy(*group_keys, "grade").orderBy(tiebreaker)
    )
    ranked = join_aggregate(
        salted.withColumn("position", local_rank), offsets, [*group_keys, "grade"]
    )
    return ranked.selectExpr(*df.columns, "rows_below + position AS position")


def add_previous_value(
    df: DataFrame, key: str, time_column: str, value_column: str
) -> DataFrame:
    """Add ``previous``, the lag of non-null ``value_column`` per key, ordered by time then value.

    The lag is first computed within one-minute buckets. Only the first row of each bucket joins
    the key's cross-bucket window, so that window is bounded by the time range, not the row count.
    """
    minute_window = Window.partitionBy(key, "minute").orderBy(time_column, value_column)
    full_minute_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    minute_if_resolved = when(col("previous").isNotNull(), col("minute"))
    boundary_window = Window.partitionBy(key, minute_if_resolved).orderBy("minute")
    return (
        df.withColumn("minute", time_slot(time_column, 1))
        .withColumn("previous", lag(value_column).over(minute_window))
        .withColumn("closing", last(value_column).over(full_minute_window))
        .withColumn(
            "previous", coalesce("previous", lag("closing").over(boundary_window))
        )
        .drop("minute", "closing")
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fits_broadcast(df: DataFrame) -> bool:
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
