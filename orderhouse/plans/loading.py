"""Load the staging table, atomically per load date.

Records are parsed once and written, unpublished, with their validation errors in ``reasons``.
Each date's load status is derived from that column alone, and only valid dates are published. The
load log is published in the same commit, so it is always consistent with the table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from orderhouse.operators import loads
from orderhouse.operators.skew import cluster_by_date
from orderhouse.operators.staging import add_audit_time
from orderhouse.plans.layers import migrate_staging
from orderhouse.schema import RAW_SCHEMA, struct_of
from orderhouse.session import single_row_df
from orderhouse.sources import raw_zone
from orderhouse.sources.lake import STAGED_ORDERS, Lake
from orderhouse.sources.store import Table, TableFiles

log = logging.getLogger(__name__)

LOAD_LOG = Table(
    "load_log",
    struct_of(
        load_date=DateType(),
        status=StringType(),
        source_rows=LongType(),
        bad_rows=LongType(),
        reasons=StringType(),
        logged_at=TimestampType(),
    ),
)
QUARANTINE = Table(
    "quarantine",
    StructType([*RAW_SCHEMA, StructField("reasons", StringType())]),
    partition_by="load_date",
)


def load_files(lake: Lake, load_dates: Iterable[date] | None = None) -> DataFrame:
    """Load the landed files for the given dates (all by default), and return each date's result.

    A date whose files contain no records is still loaded, which clears its partition.
    """
    dates = (
        raw_zone.list_landed_dates(lake)
        if load_dates is None
        else sorted(set(load_dates))
    )
    for load_date in dates:
        if not raw_zone.is_landed(lake, load_date):
            raise FileNotFoundError(f"No file has been landed for {load_date}")
    expected_dates = single_row_df(lake.spark, dates=dates).selectExpr(
        "explode(cast(dates AS array<date>)) AS load_date"
    )
    return _load_validated_records(
        lake,
        loads.judged_exports(raw_zone.list_landed_exports(lake, dates).read()),
        expected_dates,
    )


def load_records(lake: Lake, records: DataFrame) -> DataFrame:
    """Load records that are already split into string columns, and return each date's result."""
    return _load_validated_records(lake, loads.judged_records(cluster_by_date(records)))


def backfill(
    lake: Lake,
    records: DataFrame,
    dates_per_step: int = 31,
    stop_after: int | None = None,
) -> Sequence[date]:
    """Load the dates missing from the load log, oldest first, and return them.

    Progress is published after every batch, so an interruption loses at most one batch.
    ``stop_after`` limits the dates per run, for backfills that must fit into maintenance windows.
    """
    lake.staging.create(STAGED_ORDERS, LOAD_LOG)
    processed_dates = loads.distinct_dates(read_load_log(lake), "load_date")
    pending_dates = sorted(
        loads.distinct_dates(records, "load_date") - processed_dates
    )[:stop_after]
    for start in range(0, len(pending_dates), dates_per_step):
        batch_dates = pending_dates[start : start + dates_per_step]
        load_records(lake, records.filter(col("load_date").isin(batch_dates)))
    return pending_dates


def read_load_log(lake: Lake) -> DataFrame:
    """Return the status, rejection reasons and timestamp of every load so far."""
    return lake.staging.snapshot()[LOAD_LOG].read()


def load_with_quarantine(lake: Lake, records: DataFrame) -> DataFrame:
    """Stage valid records and quarantine invalid ones, overwriting their load dates in both tables.

    Returns the quarantined records.
    """
    snapshot = migrate_staging(lake)
    staged_files, quarantined_files = write_staged_and_quarantined(lake, records)
    dates = staged_files.dates | quarantined_files.dates
    snapshot.publish(
        snapshot[STAGED_ORDERS].without(dates) + staged_files,
        snapshot[QUARANTINE].without(dates) + quarantined_files,
    )
    return quarantined_files.read()


def write_staged_and_quarantined(lake: Lake, records: DataFrame) -> list[TableFiles]:
    """Write valid records to staging and invalid records to quarantine, without publishing.

    Invalid records retain their raw values, so the source is not read or parsed twice.
    """
    original_expr = f"if(reasons <> '', struct({', '.join(QUARANTINE.schema.names)}), NULL) AS original"
    validated = add_audit_time(
        loads.judged_records(cluster_by_date(records), original_expr), "loaded_at"
    )
    valid_files, invalid_files = lake.staging.write_apart(
        STAGED_ORDERS, validated, col("reasons") != ""
    )
    raw_records = invalid_files.read(struct_of(original=QUARANTINE.schema)).select(
        "original.*"
    )
    return [valid_files, lake.staging.write(QUARANTINE, raw_records)]


def replace_load_dates(
    lake: Lake, typed_records: DataFrame, load_dates: Iterable[date]
) -> None:
    """Overwrite the given date partitions without validation. Dates with no rows are cleared."""
    snapshot = migrate_staging(lake)
    dates = list(load_dates)
    df = add_audit_time(typed_records.filter(col("load_date").isin(dates)), "loaded_at")
    snapshot.publish(snapshot[STAGED_ORDERS].without(dates) + _write_staged(lake, df))


def append_staged(lake: Lake, df: DataFrame) -> None:
    """Append rows to staging. They must already be typed and have an audit timestamp."""
    snapshot = migrate_staging(lake)
    snapshot.publish(snapshot[STAGED_ORDERS] + _write_staged(lake, df))


def _write_staged(lake: Lake, df: DataFrame) -> TableFiles:
    clustered = cluster_by_date(df.to(STAGED_ORDERS.schema))
    return lake.staging.write(STAGED_ORDERS, clustered, clustered=True)


def _load_validated_records(
    lake: Lake, validated: DataFrame, expected_dates: DataFrame | None = None
) -> DataFrame:
    snapshot = migrate_staging(lake)
    staged_files = lake.staging.write(
        STAGED_ORDERS, add_audit_time(validated, "loaded_at"), clustered=True
    )
    validation_results = staged_files.read(
        struct_of(load_date=DateType(), reasons=StringType())
    )
    load_results = loads.load_verdicts(validation_results, "load_date", expected_dates)
    load_log_files = lake.staging.write(
        LOAD_LOG, add_audit_time(load_results, "logged_at")
    )

    accepted_dates = []
    for result in load_log_files.read().collect():
        if result.status == loads.LOADED:
            accepted_dates.append(result.load_date)
        else:
            log.warning(
                "The load of %s was rejected: %s", result.load_date, result.reasons
            )
    snapshot.publish(
        snapshot[STAGED_ORDERS].without(accepted_dates)
        + staged_files.only(accepted_dates),
        snapshot[LOAD_LOG] + load_log_files,
    )
    return load_log_files.read()
