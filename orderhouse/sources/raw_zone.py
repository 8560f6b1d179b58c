"""The raw zone: exports stored unmodified as ``raw/orders/load_date=YYYY-MM-DD/<file name>``."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bround,
    col,
    collect_list,
    concat,
    get,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from orderhouse.operators.exports import EXPORTS_FOLDER, export_relative_path
from orderhouse.session import materialize
from orderhouse.sources import raw_files, storage
from orderhouse.sources.filesystem import Folder, hadoop_settings
from orderhouse.sources.lake import Lake
from orderhouse.sources.storage import Storage

log = logging.getLogger(__name__)

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(raw_files)
cloudpickle.register_pickle_by_value(storage)

# Larger files are read in splits of about this size.
SPLIT_BYTES = 16 * 1024 * 1024
_SPLITS_PER_TASK = 8
# Estimated cost of opening a file, in equivalent bytes read.
_OPEN_COST_BYTES = 256 * 1024
_BYTES_PER_MB = 1024 * 1024
_FILE_SCHEMA = "load_date date, file_name string, path string"


@dataclass(frozen=True)
class ExportFiles:
    """CSV files in one storage backend: ``load_date``, ``file_name``, ``path``, ``size_bytes``."""

    storage: Storage
    files: DataFrame

    def read(self, split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Read the files into rows of ``load_date``, ``file_name`` and ``csv_text``.

        A file larger than ``split_bytes`` produces one row per split, each including the header.
        Together, the splits contain exactly the records of the original file.
        """
        num_tasks_expr = (
            f"sum(size_bytes + {_OPEN_COST_BYTES}) DIV {_SPLITS_PER_TASK * SPLIT_BYTES}"
        )
        num_tasks, max_file_bytes = self.files.selectExpr(
            num_tasks_expr, "max(size_bytes)"
        ).first()
        num_tasks = max(
            num_tasks or 0, self.files.sparkSession.sparkContext.defaultParallelism
        )
        splits_df = self.files.filter(col("size_bytes") <= split_bytes).selectExpr(
            "load_date", "file_name", "path", "0L AS start", "size_bytes AS stop"
        )
        if (max_file_bytes or 0) > split_bytes:
            splits_df = splits_df.union(
                self._pieces_of_large_files(split_bytes, num_tasks)
            )
        read_splits = partial(raw_files.read_pieces, self.storage)
        return (
            splits_df.repartition(num_tasks)
            .mapInArrow(read_splits, "load_date date, file_name string, content binary")
            .selectExpr("load_date", "file_name", "string(content) AS csv_text")
        )

    def _pieces_of_large_files(self, split_bytes: int, num_tasks: int) -> DataFrame:
        """Find record boundaries in parallel, shuffling offsets rather than file contents.

        Whether a block starts inside quotes depends on all preceding blocks. Each block is thus
        scanned from every possible parser state, and only those transitions are chained per file.
        """
        blocks = sort_array(collect_list(struct("start", "outcomes"))).alias("blocks")
        return (
            self.files.filter(col("size_bytes") > split_bytes)
            .selectExpr(
                "*", f"explode(sequence(0L, size_bytes - 1, {split_bytes})) AS start"
            )
            .selectExpr("*", f"least(start + {split_bytes}, size_bytes) AS stop")
            .repartition(num_tasks)
            .mapInArrow(
                partial(raw_files.survey_blocks, self.storage),
                f"{_FILE_SCHEMA}, size_bytes long, start long, stop long, outcomes array<array<long>>",
            )
            .groupBy(self.files.columns)
            .agg(blocks)
            .mapInArrow(raw_files.cut_files, f"{_FILE_SCHEMA}, start long, stop long")
        )


def list_incoming_exports(
    spark: SparkSession, path: str, load_date: date
) -> ExportFiles:
    """List the file at ``path`` or all files in that folder, including empty and hidden ones.

    Subfolders, Hadoop checksum files and success markers are skipped with a warning.
    """
    backend, entries_df = _list_entries(
        spark, Folder(spark, path).resolved, {load_date: ""}, are_stored=False
    )
    entries_df = materialize(entries_df)
    num_skipped, example = (
        entries_df.filter("NOT is_data")
        .selectExpr("count(*)", "min(file_name)")
        .first()
    )
    if num_skipped:
        log.warning(
            "%d entries of %s are no data files, such as %s", num_skipped, path, example
        )
    return ExportFiles(backend, entries_df.filter("is_data").drop("is_data"))


def list_landed_exports(
    lake: Lake, load_dates: Iterable[date] | None = None
) -> ExportFiles:
    """List the landed files for ``load_dates`` (default: all), scanning folders in parallel."""
    dates = list_landed_dates(lake) if load_dates is None else load_dates
    folders = {
        load_date: f"/{EXPORTS_FOLDER}/load_date={load_date}" for load_date in dates
    }
    backend, entries_df = _list_entries(
        lake.spark, Folder(lake.spark, lake.root).resolved, folders, True
    )
    return ExportFiles(backend, entries_df.filter("is_data").drop("is_data"))


def validate_storage_uri(spark: SparkSession, root: str) -> str:
    """The URI without a closing slash. Raises if the session's settings do not cover it."""
    _resolve_storage(spark, root)
    return root.rstrip("/")


def write_exports(root: str, uploads: DataFrame | ExportFiles) -> DataFrame:
    """Write each upload by file name under the URI ``root`` when the result is evaluated.

    The result includes each file's ``path`` and the ``size_bytes`` reported by storage. Uploads
    given as ``ExportFiles`` are copied as streams, so they can be of any size.
    """
    source_storage, content_col = None, "csv_text"
    if isinstance(uploads, ExportFiles):
        source_storage = uploads.storage
        content_col = "path"
        files_df = uploads.files
        num_tasks = files_df.sparkSession.sparkContext.defaultParallelism
        uploads = files_df.withColumn("upload_id", xxhash64("path")).repartition(
            num_tasks
        )
    target_storage = _resolve_storage(uploads.sparkSession, root)
    uploads = uploads.selectExpr(
        "upload_id", "load_date", "file_name", f"{content_col} AS content"
    )
    return uploads.mapInArrow(
        partial(
            raw_files.store_files,
            target_storage,
            f"{root}/{EXPORTS_FOLDER}",
            source_storage,
        ),
        f"upload_id long, {_FILE_SCHEMA}, size_bytes long",
    )


def checksum_exports(root: str, stored_df: DataFrame) -> DataFrame:
    """Read back each file stored by ``write_exports`` and return its name, size and SHA-256."""
    checksums_df = stored_df.select("upload_id", "load_date", "path").mapInArrow(
        partial(raw_files.digest_files, _resolve_storage(stored_df.sparkSession, root)),
        "upload_id long, load_date date, path string, size_bytes long, content_sha256 string",
    )
    name_expr = f"substr(path, {len(root) + 2}) AS object_name"
    return checksums_df.selectExpr(
        "upload_id", "load_date", name_expr, "size_bytes", "content_sha256"
    )


def list_landed_dates(lake: Lake) -> list[date]:
    """Return the sorted load dates that have at least one file, even an empty one."""
    zone = Folder(lake.spark, f"{lake.root}/{EXPORTS_FOLDER}")
    if not zone.exists():
        raise FileNotFoundError(f"There is no raw zone in {lake.root}")
    names = (name for name in zone.names() if name.startswith("load_date="))
    dates = (date.fromisoformat(name.removeprefix("load_date=")) for name in names)
    return sorted(load_date for load_date in dates if is_landed(lake, load_date))


def is_landed(lake: Lake, load_date: date) -> bool:
    """Return whether any file has landed for ``load_date``."""
    return not Folder(
        lake.spark, f"{lake.root}/{EXPORTS_FOLDER}/load_date={load_date}"
    ).is_empty()


def raw_file_manifest(lake: Lake) -> DataFrame:
    """Return the path and size of every landed file without opening it."""
    return list_landed_exports(lake).files.select(*manifest_columns())


def manifest_columns() -> list[Column]:
    """Return columns for a file's load date, lake-relative path and size in bytes and megabytes."""
    # A byte count divided by a power of two is exact as a double, so rounding ties are exact too.
    megabytes = bround(col("size_bytes") / _BYTES_PER_MB, 2).cast("decimal(10,2)")
    return [
        col("load_date"),
        export_relative_path().alias("file_path"),
        col("size_bytes"),
        megabytes.alias("file_size_mb"),
    ]


def _list_entries(
    spark: SparkSession, root: str, subpaths: Mapping[date, str], are_stored: bool
) -> tuple[Storage, DataFrame]:
    """Return the storage backend and the entries at each date's subpath of the URI ``root``."""
    backend = _resolve_storage(spark, root)
    index = col("id").cast("int")
    locations_df = spark.range(len(subpaths)).select(
        get(lit(list(subpaths)).cast("array<date>"), index).alias("load_date"),
        concat(
            lit(root), get(lit(list(subpaths.values())).cast("array<string>"), index)
        ),
    )
    return backend, locations_df.toDF("load_date", "location").mapInArrow(
        partial(raw_files.list_files, backend, are_stored),
        f"{_FILE_SCHEMA}, size_bytes long, is_data boolean",
    )


def _resolve_storage(spark: SparkSession, location: str) -> Storage:
    return Storage.of(location, partial(hadoop_settings, spark))
