"""Spark session setup and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tables are partitioned by date, with too few partitions to justify a listing task for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A daily run or a micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build the project's SparkSession. By default, ``spark-submit`` sets master and resources."""
    builder = SparkSession.builder.appName("orderhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which all executors must share.

    The checkpoint directory is optional only in local mode, which falls back to a temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="orderhouse-")
        sc.setCheckpointDir(checkpoint_dir)
    return (
        f"{checkpoint_dir.rstrip('/')}/orderhouse-{sc.applicationId}/{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet and read it back.

    The result is computed once and survives executor loss. Unlike a checkpoint, it gives Spark
    size statistics for choosing join strategies and supports column pruning.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession))


class ScratchSpace:
    """Context manager for a scratch directory of intermediate tables, deleted on exit.

    Call ``materialize`` inside the ``with`` block on any result that must outlive it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` until the ``with`` block exits."""
        return _write_and_reload(df, f"{self._folder}/{uuid.uuid4().hex}")


def single_row_df(spark: SparkSession, **values: Any) -> DataFrame:
    """Build a single row of literals. Unlike ``createDataFrame``, this needs no Python worker."""
    literals = (lit(value).alias(name) for name, value in values.items())
    return spark.range(0, 1, numPartitions=1).select(*literals)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
