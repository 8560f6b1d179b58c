"""Read external inputs, CSV exports and Parquet tables, without schema inference."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from orderhouse import schema
from orderhouse.sources.filesystem import Folder
from orderhouse.sources.lake import Lake
from orderhouse.sources.raw_zone import ExportFiles, list_incoming_exports
from orderhouse.sources.store import WRITE_ID, TableFiles

INPUT_SCHEMAS = {
    "order_files": schema.UPLOAD_SCHEMA,
    "raw_orders": schema.RAW_SCHEMA,
    "stg_orders": schema.STAGING_SCHEMA,
    "stg_orders_legacy": schema.LEGACY_STAGING_SCHEMA,
    "wh_restaurants": schema.RESTAURANT_SCHEMA,
    "wh_customers": schema.CUSTOMER_SCHEMA,
    "wh_orders": schema.FACT_SCHEMA,
    "order_reviews": schema.REVIEW_SCHEMA,
}
_MAX_BATCH_BYTES = 256 * 1024**3
_LAKE_TABLE_READERS = {
    "stg_orders": Lake.staged_orders,
    "wh_restaurants": Lake.restaurants,
    "wh_customers": Lake.customers,
    "wh_orders": Lake.facts,
}


def read_uploads(
    spark: SparkSession, path: str, load_date: date | None = None
) -> DataFrame | ExportFiles:
    """Read a Parquet table of uploads or, given a ``load_date``, list the CSV files at ``path``."""
    if load_date is None:
        return read_parquet(spark, path, schema.UPLOAD_SCHEMA)
    _require_path_exists(spark, path)
    return list_incoming_exports(spark, path, load_date)


def read_parquet(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema. Raise if the path does not exist."""
    _require_path_exists(spark, path)
    return spark.read.schema(columns).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    columns: StructType,
    max_batch_bytes: int = _MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet file, or the files that arrive in a folder or its date partitions.

    A backlog is processed in micro-batches of at most ``max_batch_bytes``. Files are never skipped
    because of their age.
    """
    _require_path_exists(spark, path)
    source = Folder(spark, path)
    # The file stream source requires a plain path to be a folder, so use a glob for a single file.
    parent, _, name = source.location.rpartition("/")
    pattern = f"{parent}/{{{name}}}" if source.is_file() else source.location
    return _read_stream(spark, pattern, columns, maxBytesPerTrigger=max_batch_bytes)


def stream_published(files: TableFiles) -> DataFrame:
    """Stream the published folders of a lake table, excluding rejected and replaced loads.

    The folder list is fixed when the stream starts, so restart it after each load to process only
    the new folders. A stream cannot retract rows: if a partition it has already read is reloaded or
    compacted, any report that aggregates those rows must be rebuilt.
    """
    pattern = f"{files.location}/{{{','.join(files.folders) or 'none'}}}"
    columns = StructType([*files.table.schema, StructField(WRITE_ID, StringType())])
    options = {"basePath": files.location, "maxBytesPerTrigger": _MAX_BATCH_BYTES}
    return _read_stream(files.store.spark, pattern, columns, **options).drop(WRITE_ID)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, falling back to the matching lake table."""
    try:
        return read_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])
    except FileNotFoundError:
        lake = Lake(spark, data_dir)
        if name in _LAKE_TABLE_READERS and lake.staging.snapshot().tables:
            return _LAKE_TABLE_READERS[name](lake)
        raise


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream ``<name>.parquet`` from ``data_dir``, falling back to the lake's staging table."""
    try:
        return stream_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])
    except FileNotFoundError:
        if files := Lake(spark, data_dir).staging.snapshot().tables.get(name):
            return stream_published(files)
        raise


def _read_stream(
    spark: SparkSession, pattern: str, columns: StructType, **options: object
) -> DataFrame:
    # Put partition columns last, whether or not any partition folders exist yet.
    partition_order = {WRITE_ID: 1, "load_date": 2}
    read_schema = StructType(
        sorted(columns, key=lambda field: partition_order.get(field.name, 0))
    )
    reader = spark.readStream.schema(read_schema).options(
        maxFileAge="36500d", **options
    )
    return reader.parquet(pattern).select(columns.names)


def _require_path_exists(spark: SparkSession, path: str) -> None:
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"There is no source at {path}")
