"""Apply micro-batches to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderhouse.operators.loads import distinct_dates
from orderhouse.session import materialize
from orderhouse.sources.store import Snapshot, Store, TableFiles

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    name: str,
    df: DataFrame,
    store: Store,
    process_batch: Callable[[Snapshot, DataFrame], Iterable[TableFiles]],
    interval: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that commits the output of ``process_batch`` for each micro-batch of ``df``.

    The batch ID is committed together with the output, so a batch replayed after a restart is
    detected and changes nothing. The query triggers every ``interval``, such as '1 minute';
    without one it processes the available input and stops. With ``large_state``, state is kept in
    RocksDB rather than on the heap, unless the session already configures a state store provider.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = store.snapshot()
        if batch_id > snapshot.progress.get(name, -1):
            snapshot.publish(*process_batch(snapshot, batch), progress={name: batch_id})
        else:
            # Spark saves the state of a stateful stream only when the batch is computed.
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with _temporary_conf_defaults(
        df.sparkSession, _ROCKSDB_STATE_SETTINGS if large_state else {}
    ):
        return writer.start()


def upsert(
    files: TableFiles,
    changes: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> TableFiles:
    """Overwrite the partitions affected by ``changes`` with ``merge(existing rows, changes)``."""
    changes = materialize(changes)
    dates = distinct_dates(changes, files.table.partition_by)
    merged = merge(files.only(dates).read(), changes)
    return files.without(dates) + files.store.write(files.table, merged)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A stream copies the config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
