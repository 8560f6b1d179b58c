"""Land incoming data in the raw zone by load date, without validation or transformation."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import DateType, StringType

from orderhouse.operators import exports
from orderhouse.operators.skew import cluster_by_date
from orderhouse.operators.staging import map_source_columns
from orderhouse.schema import HEADERS, SOURCE_COLUMNS, struct_of
from orderhouse.session import materialize
from orderhouse.sources import raw_zone
from orderhouse.sources.filesystem import Folder
from orderhouse.sources.lake import Lake
from orderhouse.sources.raw_zone import ExportFiles

log = logging.getLogger(__name__)

RECORDS_FOLDER = "raw/order_records"
_RECORDS_SCHEMA = struct_of(
    **dict.fromkeys(HEADERS, StringType()), load_date=DateType()
)
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "quoteAll": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def validate_uploads(uploads: DataFrame | ExportFiles) -> DataFrame:
    """Profile each upload's shape before landing. Files of any size are read in parallel chunks."""
    file_keys = ("load_date", "file_name")
    if isinstance(uploads, ExportFiles):
        return exports.aggregate_file_shapes(
            exports.profile_file_shapes(uploads.read(), *file_keys), *file_keys
        )
    return exports.profile_file_shapes(uploads, *file_keys)


def land_order_files(lake: Lake, uploads: DataFrame | ExportFiles) -> DataFrame:
    """Write the latest upload of each file byte for byte, and return the manifest."""
    root = raw_zone.validate_storage_uri(
        lake.spark, Folder(lake.spark, lake.root).resolved
    )
    Folder(lake.spark, f"{lake.root}/{exports.EXPORTS_FOLDER}").create()
    manifest = raw_zone.write_exports(root, _deduplicate_uploads(uploads))
    return lake.raw.save(
        "last_landing", manifest.select("upload_id", *raw_zone.manifest_columns())
    )


def land_object_store(
    spark: SparkSession, root: str, uploads: DataFrame | ExportFiles
) -> DataFrame:
    """Write the latest upload of each file under the URI ``root``, then read back and checksum it.

    Endpoint and credentials come from the session's storage settings, and no Hadoop connector is
    needed. A root that those settings do not cover is rejected before anything is written.
    """
    root = raw_zone.validate_storage_uri(spark, root)
    return materialize(
        raw_zone.checksum_exports(
            root, raw_zone.write_exports(root, _deduplicate_uploads(uploads))
        )
    )


def raw_shape_profile(lake: Lake) -> DataFrame:
    """Count the header columns and preview records of every landed file, including empty files."""
    chunks = raw_zone.list_landed_exports(lake).read()
    return exports.file_previews(
        chunks.withColumn("file_path", exports.export_relative_path()), "file_path"
    )


def read_raw_orders(lake: Lake, load_dates: Iterable[date] | None = None) -> DataFrame:
    """Read the landed files for the given dates (all by default) into string columns."""
    return read_complete_files(
        lake, raw_zone.list_landed_exports(lake, load_dates).read()
    )


def read_complete_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Read records from files that have all required headers, and save a report of skipped files."""
    report = lake.report("incomplete_files")
    if skipped_count := report.save("files", exports.incomplete_files(files)).count():
        log.warning(
            "%d files lack a required header; see %s", skipped_count, report.root
        )
    return exports.read_order_files(files)


def land_raw(lake: Lake, records: DataFrame) -> None:
    """Write raw string records as plain CSV with the source headers, partitioned by load date.

    Dynamic partition overwrite replaces only the dates in ``records``, once the write succeeds.
    """
    column_exprs = (f"{column.name} AS `{column.header}`" for column in SOURCE_COLUMNS)
    writer = (
        cluster_by_date(records)
        .selectExpr(*column_exprs, "load_date")
        .write.partitionBy("load_date")
    )
    writer = writer.options(partitionOverwriteMode="dynamic", **_CSV_OPTIONS)
    writer.csv(f"{lake.root}/{RECORDS_FOLDER}", mode="overwrite")


def read_landed_records(
    lake: Lake, load_dates: Iterable[date] | None = None
) -> DataFrame:
    """Read the output of ``land_raw`` for loading. CSV has no nulls, so missing values are ``''``."""
    reader = lake.spark.read.schema(_RECORDS_SCHEMA).options(**_CSV_OPTIONS)
    landed = reader.csv(f"{lake.root}/{RECORDS_FOLDER}")
    if load_dates is not None:
        landed = landed.filter(col("load_date").isin(list(load_dates)))
    partition_path = concat(lit(f"{RECORDS_FOLDER}/load_date="), col("load_date"))
    return (
        map_source_columns(landed)
        .fillna("")
        .withColumn("source_file_name", partition_path)
    )


def _deduplicate_uploads(uploads: DataFrame | ExportFiles) -> DataFrame | ExportFiles:
    return (
        uploads
        if isinstance(uploads, ExportFiles)
        else exports.get_latest_uploads(uploads)
    )
