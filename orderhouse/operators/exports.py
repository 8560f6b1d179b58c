"""Read and inspect CSV exports that are held one per row, as ``csv_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    reverse,
    size,
    transform,
    when,
)

from orderhouse.functions import csv_text
from orderhouse.schema import HEADERS, LINEAGE_COLUMNS, SOURCE_COLUMNS, SOURCE_NAMES
from orderhouse.session import materialize

EXPORTS_FOLDER = "raw/orders"
MISSING_HEADER = "missing_header"
NOT_UTF8 = "file:not_utf8"

# How many records a preview of a file shows.
SAMPLE_RECORDS = 5
# Records are parsed in chunks. The small files of a date share a few; a large file fills many.
CHUNKS_PER_DATE = 8
RECORDS_PER_CHUNK = 20_000

_REQUIRED_HEADERS_SQL = "array({})".format(
    ", ".join(f"'{header}'" for header in HEADERS)
)


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """The newest upload of each file.

    The ids are chosen and measured first, so the texts are shuffled only if there are very many.
    """
    newest = uploads.groupBy("load_date", "file_name").agg(
        F.max("upload_id").alias("upload_id")
    )
    return uploads.join(
        materialize(newest.select("upload_id")), "upload_id", "left_semi"
    )


def export_relative_path() -> Column:
    """A file's path relative to the lake, from its ``load_date`` and ``file_name``."""
    return expr(
        f"concat('{EXPORTS_FOLDER}/load_date=', string(load_date), '/', file_name)"
    )


def add_lineage(rows: DataFrame) -> DataFrame:
    """Add ``source_file_name``: the whole relative path of the file that a row came from."""
    return rows.withColumn("source_file_name", export_relative_path())


def add_header_columns(files: DataFrame) -> DataFrame:
    """Add ``header``, the cells of the first record, and the required ones that are ``missing``."""
    unescaped = f"transform(header, cell -> {csv_text.unescape_sql('cell')})"
    return (
        files.withColumn("header", csv_text.extract_escaped_header(col("csv_text")))
        .withColumn("header", expr(unescaped))
        .withColumn("missing", expr(f"array_except({_REQUIRED_HEADERS_SQL}, header)"))
    )


def parse_export_records(
    files: DataFrame, *carried: str, only_complete: bool = False
) -> DataFrame:
    """One row of text cells per data record, each file bound by its own header.

    An empty cell is ``''`` and a cell that the record or its file lacks is null. ``file_faults``
    says why the record's file is unfit to load, and is null for a sound file. The ``carried``
    columns of a file are copied to its records. The result is clustered by load date.
    ``only_complete`` leaves out the files that lack a required header.
    """
    bound = (
        csv_text.unescape_sql(f"get(cells, get(slots, {index}))") + f" AS {name}"
        for index, name in enumerate(SOURCE_NAMES)
    )
    first_chunk = (
        f"pmod(hash(source_file_name, octet_length(csv_text)), {CHUNKS_PER_DATE})"
    )
    kept = (*LINEAGE_COLUMNS, "file_faults", *carried)
    records = csv_text.extract_records(col("csv_text"))
    if only_complete:
        # A filter would be pushed below the header's columns and derive them a second time.
        records = when(size("missing") == 0, records)
    return (
        _add_column_layout(add_lineage(add_header_columns(files)))
        .withColumn("chunk", expr(first_chunk))
        .select(*kept, "slots", "chunk", posexplode(records))
        .filter("pos > 0")
        .withColumn("chunk", expr(f"chunk + pos div {RECORDS_PER_CHUNK}"))
        .hint("rebalance", "load_date", "chunk")
        .withColumn("cells", csv_text.escaped_cells(col("col")))
        .selectExpr(*bound, *kept)
    )


def read_order_files(files: DataFrame) -> DataFrame:
    """The records of all files that have every required header, as text cells with lineage."""
    return parse_export_records(files, only_complete=True).drop("file_faults")


def incomplete_files(files: DataFrame) -> DataFrame:
    """The files that ``read_order_files`` leaves out, with the headers that they lack."""
    incomplete = add_lineage(add_header_columns(files)).filter("size(missing) > 0")
    return incomplete.select(
        *LINEAGE_COLUMNS, col("missing").alias("missing_headers")
    ).distinct()


def source_column_positions(files: DataFrame, *carried: str) -> DataFrame:
    """For each file and source column, which cell feeds it, counting from 1; null if none."""
    slots = _add_column_layout(add_header_columns(files)).select(
        *carried, posexplode_outer("slots")
    )
    return slots.select(
        *carried,
        get(lit(list(HEADERS)), "pos").alias("header"),
        get(lit(list(SOURCE_NAMES)), "pos").alias("column_name"),
        (col("col") + 1).alias("cell_position"),
    )


def profile_file_shapes(files: DataFrame, *carried: str) -> DataFrame:
    """Header width, record count and ragged records of every file, without judging any value."""
    widths = transform(
        csv_text.extract_records(col("csv_text")),
        lambda record: size(csv_text.escaped_cells(record)),
    )
    measured = add_header_columns(files).select(
        *carried,
        size("header").alias("column_count"),
        size("missing").alias("missing_headers"),
        widths.alias("widths"),
    )
    record_count = "greatest(size(widths) - 1, 0)"
    return measured.selectExpr(
        *carried,
        "size(widths) > 0 AS readable",
        "column_count",
        "missing_headers",
        f"bigint({record_count}) AS record_count",
        f"least({record_count}, {SAMPLE_RECORDS}) AS sample_row_count",
        "bigint(size(filter(widths, width -> width < column_count))) AS short_records",
        "bigint(size(filter(widths, width -> width > column_count))) AS long_records",
    )


def aggregate_file_shapes(shapes: DataFrame, *file: str) -> DataFrame:
    """Add up the ``file_shapes`` of the pieces in which each ``file`` was read."""
    return shapes.groupBy(*file).agg(
        *(
            F.max(name).alias(name)
            for name in ("readable", "column_count", "missing_headers")
        ),
        F.sum("record_count").alias("record_count"),
        _sample_row_count(col("record_count")),
        *(F.sum(name).alias(name) for name in ("short_records", "long_records")),
    )


def file_previews(pieces: DataFrame, *file: str) -> DataFrame:
    """Header width and number of preview records of each ``file``. No record is split up."""
    text = col("csv_text")
    return pieces.groupBy(*file).agg(
        F.max(size(csv_text.extract_escaped_header(text))).alias("column_count"),
        _sample_row_count(greatest(size(csv_text.extract_records(text)) - 1, lit(0))),
    )


def header_drift(uploads: DataFrame) -> DataFrame:
    """One row per upload and header that is ``missing``, ``unexpected`` or ``repeated``."""
    drifts = {
        "missing": "missing",
        "unexpected": f"array_except(header, {_REQUIRED_HEADERS_SQL})",
        "repeated": f"filter({_REQUIRED_HEADERS_SQL}, name -> size(filter(header, cell -> cell = name)) > 1)",
    }
    findings = ", ".join(
        f"transform({names}, name -> struct(name AS header, '{drift}' AS drift))"
        for drift, names in drifts.items()
    )
    of_readable = f"inline(if(size(header) > 0, concat({findings}), NULL))"
    drifted = add_header_columns(uploads).selectExpr(
        "upload_id", "load_date", "file_name", of_readable
    )
    return drifted.select("upload_id", "header", "load_date", "file_name", "drift")


def _sample_row_count(records: Column) -> Column:
    return (
        least(F.sum(records), lit(SAMPLE_RECORDS)).cast("int").alias("sample_row_count")
    )


def _add_column_layout(files: DataFrame) -> DataFrame:
    """Add ``slots``, the cell index of each source column (the last if repeated), and faults."""
    from_end = "nullif(array_position(backwards, name), 0)"
    faults = [
        f"if(array_contains(missing, '{column.header}'), '{column.name}:{MISSING_HEADER}', NULL)"
        for column in SOURCE_COLUMNS
    ]
    faults.append(f"if(is_valid_utf8(csv_text), NULL, '{NOT_UTF8}')")
    return files.withColumn("backwards", reverse("header")).selectExpr(
        "*",
        f"transform({_REQUIRED_HEADERS_SQL}, name -> int(size(header) - {from_end})) AS slots",
        f"nullif(concat_ws(',', {', '.join(faults)}), '') AS file_faults",
    )
