"""Ingest a stream of file uploads or individual records into staging."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    input_file_name,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from orderhouse.functions.measures import money_sum
from orderhouse.functions.text import all_non_blank
from orderhouse.operators import loads
from orderhouse.operators.exports import add_lineage
from orderhouse.operators.skew import join_dimension
from orderhouse.operators.staging import add_audit_time
from orderhouse.plans.layers import migrate_staging
from orderhouse.plans.loading import write_staged_and_quarantined
from orderhouse.schema import LINEAGE_COLUMNS, MONEY_SUM, struct_of
from orderhouse.session import materialize
from orderhouse.sources.lake import STAGED_ORDERS, Lake
from orderhouse.sources.store import Snapshot, Table, TableFiles
from orderhouse.streaming.sink import start_stream

UPLOAD_LOG = Table(
    "upload_log",
    struct_of(
        upload_id=LongType(),
        load_date=DateType(),
        file_name=StringType(),
        status=StringType(),
        source_rows=LongType(),
        bad_rows=LongType(),
        reasons=StringType(),
    ),
    partition_by="load_date",
)
_INTAKE_COUNTS = ("staged_rows", "quarantined_rows", "missing_id_rows")
INTAKE_LOG = Table(
    "intake_log",
    struct_of(
        load_date=DateType(),
        source_file_name=StringType(),
        **dict.fromkeys(_INTAKE_COUNTS, LongType()),
        total_sum=MONEY_SUM,
        last_order_at=TimestampNTZType(),
    ),
)


def stream_files_to_staging(
    lake: Lake, uploads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stage the latest valid upload of each file, and log every upload's validation result."""

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> list[TableFiles]:
        metadata = batch.select("upload_id", "load_date", "file_name")
        validated = materialize(loads.judged_exports(batch, "upload_id"))
        statuses = metadata.join(
            loads.load_verdicts(validated, "upload_id", metadata), "upload_id"
        )
        batch_log = lake.staging.write(UPLOAD_LOG, statuses)
        upload_log = snapshot[UPLOAD_LOG] + batch_log

        history = upload_log.only(batch_log.dates).read()
        latest = _uploads_per_file(history).selectExpr(
            "staged_upload_id AS upload_id", *LINEAGE_COLUMNS
        )
        to_stage = materialize(latest.join(batch_log.read(), "upload_id", "left_semi"))
        rows = join_dimension(validated, to_stage, "upload_id", "left_semi").drop(
            "upload_id", "reasons"
        )
        return [
            upload_log,
            _replace_file_rows(
                snapshot[STAGED_ORDERS], batch_log.dates, to_stage, rows
            ),
        ]

    _partition_upload_log(migrate_staging(lake))
    return start_stream("uploads", uploads, lake.staging, process_batch, interval)


def staged_files(lake: Lake) -> DataFrame:
    """Return upload and rejection counts, the staged upload ID and totals per streamed file."""
    snapshot = lake.staging.snapshot()
    files = _uploads_per_file(snapshot[UPLOAD_LOG].read())
    totals = loads.with_staged_totals(
        files, snapshot[STAGED_ORDERS].read(), "source_file_name"
    )
    return totals.drop("source_file_name", "last_order_at")


def stream_stage_orders(
    lake: Lake, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Cast valid records and append them to staging. Quarantine invalid records unchanged.

    Each batch also logs its data quality counts, so monitoring them never scans staging.
    """

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> list[TableFiles]:
        staged, quarantined = write_staged_and_quarantined(lake, batch)
        batch_log = lake.staging.write(
            INTAKE_LOG, _count_intake(staged.read(), quarantined.read())
        )
        return [
            snapshot[files.table] + files for files in (staged, quarantined, batch_log)
        ]

    migrate_staging(lake)
    return start_stream("records", records, lake.staging, process_batch, interval)


def intake_counts(lake: Lake) -> DataFrame:
    """Return staged and quarantined row counts and staged data quality per streamed file."""
    return _sum_intake(lake.staging.snapshot()[INTAKE_LOG].read())


def _replace_file_rows(
    staged: TableFiles, dates: set[date], files: DataFrame, new_rows: DataFrame
) -> TableFiles:
    """Replace the rows of ``files`` with ``new_rows``, rewriting only the affected folders."""
    folder = regexp_extract(input_file_name(), "([^/]+/[^/]+)/[^/]+$", 1).alias(
        "folder"
    )
    file_folders = staged.only(dates).read().select(folder, "source_file_name")
    stale_folders = (
        join_dimension(file_folders, files, "source_file_name", "left_semi")
        .select("folder")
        .distinct()
    )
    stale_files = replace(
        staged, folders=tuple(row.folder for row in stale_folders.collect())
    )
    unchanged_rows = join_dimension(
        stale_files.read(), files, "source_file_name", "left_anti"
    )
    rewritten_files = staged.store.write(
        staged.table, add_audit_time(new_rows, "loaded_at").unionByName(unchanged_rows)
    )
    return staged - stale_files + rewritten_files


def _partition_upload_log(snapshot: Snapshot) -> None:
    """Migrate an unpartitioned upload log to the date-partitioned layout."""
    log = snapshot[UPLOAD_LOG]
    if not log.table.partition_by:
        snapshot.publish(snapshot.store.write(UPLOAD_LOG, log.read()))


def _count_intake(staged: DataFrame, quarantined: DataFrame) -> DataFrame:
    staged_metrics = staged.select(
        *LINEAGE_COLUMNS,
        lit(1).alias("staged_rows"),
        (~all_non_blank("order_id", "restaurant_id", "customer_id"))
        .cast("int")
        .alias("missing_id_rows"),
        col("total").alias("total_sum"),
        col("order_placed_at").alias("last_order_at"),
    )
    quarantined_metrics = quarantined.selectExpr(
        *LINEAGE_COLUMNS, "1 AS quarantined_rows"
    )
    return _sum_intake(
        staged_metrics.unionByName(quarantined_metrics, allowMissingColumns=True)
    )


def _sum_intake(counts: DataFrame) -> DataFrame:
    return counts.groupBy("load_date", "source_file_name").agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in _INTAKE_COUNTS),
        money_sum("total_sum").alias("total_sum"),
        F.max("last_order_at").alias("last_order_at"),
    )


def _uploads_per_file(upload_log: DataFrame) -> DataFrame:
    is_accepted = col("status") == loads.LOADED
    per_file = upload_log.groupBy("load_date", "file_name").agg(
        count("*").alias("uploads"),
        count_if(~is_accepted).alias("refused_uploads"),
        F.max(when(is_accepted, col("upload_id"))).alias("staged_upload_id"),
    )
    return add_lineage(per_file)
