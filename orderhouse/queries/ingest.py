"""Validate, land and read incoming export files and raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderhouse.operators import exports, loads
from orderhouse.plans import landing
from orderhouse.session import new_scratch_path
from orderhouse.sources import raw_zone
from orderhouse.sources.filesystem import Folder
from orderhouse.sources.lake import Lake
from orderhouse.sources.tables import read_table


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload parses as CSV and report its shape."""
    return exports.profile_file_shapes(
        read_table(spark, data_dir, "order_files"), "upload_id"
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing, unexpected and duplicate headers in each upload."""
    return exports.header_drift(read_table(spark, data_dir, "order_files"))


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest uploads into string columns and report files with missing headers."""
    uploads_df = read_table(spark, data_dir, "order_files")
    return landing.read_complete_files(
        Lake.scratch(spark), exports.get_latest_uploads(uploads_df)
    )


def preview_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the latest uploads and report which load dates would be rejected and why."""
    files_df = exports.get_latest_uploads(read_table(spark, data_dir, "order_files"))
    return loads.load_verdicts(
        loads.judged_exports(files_df), "load_date", expected=files_df
    )


def land_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest uploads to the raw zone and list them with their stored sizes."""
    uploads_df = read_table(spark, data_dir, "order_files")
    return landing.land_order_files(Lake.scratch(spark), uploads_df)


def land_object_store(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upload the latest exports to object storage, then read them back and compute checksums."""
    uploads_df = read_table(spark, data_dir, "order_files")
    root = root or Folder(spark, new_scratch_path(spark)).resolved
    return landing.land_object_store(spark, root, uploads_df)


def land_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw records as CSV partitioned by load date and read them back."""
    lake = Lake.scratch(spark)
    landing.land_raw(lake, read_table(spark, data_dir, "raw_orders"))
    return landing.read_landed_records(lake).drop("source_file_name")


def raw_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads, then build a manifest from the raw zone's file listing."""
    return raw_zone.raw_file_manifest(_land_uploads(spark, data_dir))


def raw_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads, then return each stored file's header column count and preview size."""
    return landing.raw_shape_profile(_land_uploads(spark, data_dir))


def read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads, then parse the stored files into string columns."""
    return landing.read_raw_orders(_land_uploads(spark, data_dir))


def _land_uploads(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    landing.land_order_files(lake, read_table(spark, data_dir, "order_files"))
    return lake
