"""Apply vectorized Python functions to a DataFrame in size-limited Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Text processing uses many times the input size in memory, so split Spark's batches to this size.
BATCH_BYTES = 1 << 20
_BATCH_ROWS = 4096

# Takes one Arrow array per input column and returns one array or list per output column.
BatchFunction = Callable[..., Sequence[Any]]


def sanitize_text(col_name: str) -> Column:
    """Sanitize operator input text, replacing null with ``''`` and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence[Any]]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of batches of at most ``batch_bytes``.

    A row that exceeds the limit is passed as a single-row batch.
    """
    _configure_local_worker_path(df)
    arrow_schema = _resolve_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            sub_batch
            for batch in batches
            for sub_batch in _split_batch(batch, batch_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: BatchFunction,
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to the columns of each batch independently."""
    return map_partitions(
        df,
        lambda batches: (func(*batch.columns) for batch in batches),
        schema,
        batch_bytes,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence[Any]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must limit the group size."""
    _configure_local_worker_path(df)
    arrow_schema = _resolve_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        batch = _to_record_batch(func(group), arrow_schema)
        if group.nbytes > BATCH_BYTES:
            _release_unused_memory()
        return pa.Table.from_batches([batch])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: BatchFunction,
    added_ddl: str,
    without: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``inputs``, with one value per row.

    As with ``withColumn``, existing columns with the same name are replaced. Columns listed in
    ``without`` are dropped first to avoid serializing them to Python.
    """
    added_schema = StructType.fromDDL(added_ddl)
    inputs = [
        column.alias(f"input {i} of add_columns") for i, column in enumerate(inputs)
    ]
    input_df = df.select("*", *inputs).drop(*added_schema.names, *without)
    passthrough_fields = input_df.schema.fields[: -len(inputs)]
    fields = [*passthrough_fields, *added_schema.fields]

    def append_columns(*columns: pa.Array) -> list[Any]:
        return [
            *columns[: len(passthrough_fields)],
            *func(*columns[len(passthrough_fields) :]),
        ]

    # Use positional aliases to support duplicate column names and special characters.
    input_df = input_df.toDF(*(f"c{i}" for i in range(len(input_df.columns))))
    schema = StructType(
        [StructField(f"c{i}", f.dataType) for i, f in enumerate(fields)]
    )
    return map_batches(input_df, append_columns, schema, batch_bytes).toDF(
        *(f.name for f in fields)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by slicing ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying the bytes. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > _BATCH_ROWS or (len(batch) > 1 and batch.nbytes > max_bytes):
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def _release_unused_memory() -> None:
    """Release unused Arrow memory so a reused worker does not retain a task's peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column if isinstance(column, pa.Array) else pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema.names)


def _resolve_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _configure_local_worker_path(df: DataFrame) -> None:
    """Add the package to the ``PYTHONPATH`` of local workers. Clusters use ``--py-files``."""
    sc = df.sparkSession.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
