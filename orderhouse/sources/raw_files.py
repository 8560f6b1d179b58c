"""Executor-side raw file I/O through Arrow's file systems.

Spark cannot write a file under a given name, ignores files that are empty or start with ``_`` or
``.``, and cannot split a CSV file with multiline fields. Each function that takes ``batches`` runs
inside ``mapInArrow``.
"""

from __future__ import annotations

import codecs
import hashlib
import re
import shutil
import uuid
from collections.abc import Iterator
from itertools import batched, pairwise

import pyarrow as pa
from pyarrow.fs import FileSelector, LocalFileSystem

from orderhouse.functions.csv_text import CELL_PATTERN
from orderhouse.sources.storage import Storage

Batches = Iterator[pa.RecordBatch]

_BUFFER_BYTES = 1 << 20
_FILES_PER_BATCH = 10_000

# Success markers and checksum files that Hadoop writes alongside data files.
_HADOOP_METADATA_PATTERN = re.compile(r"_SUCCESS|\..+\.crc", re.DOTALL)
# Percent-encode only what is unsafe in a path or could be mistaken for an escape sequence.
_ESCAPE_PATTERN = r"%([01][0-9A-F]|2[5EF]|3A|5F)"
_UNSAFE_CHAR_PATTERN = re.compile(
    rf"(?s)[\x00-\x1f/:]|(?={_ESCAPE_PATTERN}|\A(\.\.?|%|{_HADOOP_METADATA_PATTERN.pattern})\Z)."
)

# The CSV parser is always in one of three states: at field start (also after a closing quote),
# unquoted, or quoted. Prepending a state's prefix to a block resumes parsing from that state.
_PARSER_STATE_PREFIXES = (b"", b"x", b'"')
_RECORD_PATTERN = re.compile(rf"{CELL_PATTERN}(?:,{CELL_PATTERN})*+[\r\n]".encode())
_COMPLETE_CELLS_PATTERN = re.compile(rf"(?:{CELL_PATTERN}[,\r\n])*+".encode())
_CLOSED_QUOTES_PATTERN = re.compile(rb'(?:"[^"]*+")*+')
_HEADER_PATTERN = re.compile(
    rb"(?:%s)?+[\r\n]*+%s" % (codecs.BOM_UTF8, _RECORD_PATTERN.pattern)
)


def encode_file_name(name: str) -> str:
    """Percent-encode the unsafe characters in a file name. An empty name becomes ``%``."""
    return _UNSAFE_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name) or "%"


def decode_file_name(encoded: str) -> str:
    """Decode a file name produced by ``encode_file_name``."""
    return (
        ""
        if encoded == "%"
        else re.sub(_ESCAPE_PATTERN, lambda match: chr(int(match[1], 16)), encoded)
    )


def store_files(
    storage: Storage, zone: str, origin: Storage | None, batches: Batches
) -> Batches:
    """Write each row's ``content`` to ``zone``, or copy the file at that path in ``origin``.

    Writes are atomic and idempotent, so task retries and speculative execution are safe. The
    output replaces ``content`` with the stored ``path`` and its ``size_bytes``.
    """
    target_fs = storage.connect()
    source_fs = origin and origin.connect()
    for batch in batches:
        paths, sizes = [], []
        for load_date, name, content in zip(
            batch["load_date"], batch["file_name"], batch["content"]
        ):
            paths.append(
                f"{zone}/load_date={load_date}/{encode_file_name(name.as_py())}"
            )
            temp_path, target = map(
                storage.path, (f"{zone}/_drafts/{uuid.uuid4().hex}", paths[-1])
            )
            if isinstance(target_fs, LocalFileSystem):
                for path in (temp_path, target):
                    target_fs.create_dir(path.rpartition("/")[0])
            with target_fs.open_output_stream(temp_path, compression=None) as stream:
                if origin:
                    with source_fs.open_input_file(
                        origin.path(content.as_py())
                    ) as source:
                        shutil.copyfileobj(source, stream, _BUFFER_BYTES)
                else:
                    stream.write(content.as_buffer())
            target_fs.move(temp_path, target)
            sizes.append(target_fs.get_file_info(target).size)
        output = batch.drop_columns("content").append_column(
            "path", pa.array(paths, pa.string())
        )
        yield output.append_column("size_bytes", pa.array(sizes, pa.int64()))


def list_files(storage: Storage, are_stored: bool, batches: Batches) -> Batches:
    """List the file or folder entries at each ``location``, flagging data files as ``is_data``."""
    fs = storage.connect()
    for row in _rows(batches):
        info = fs.get_file_info(storage.path(row["location"]))
        folder = row["location"].rpartition("/")[0] if info.is_file else row["location"]
        entries = [info] if info.is_file else fs.get_file_info(FileSelector(info.path))
        records = (
            {
                "load_date": row["load_date"],
                "file_name": (
                    decode_file_name(entry.base_name) if are_stored else entry.base_name
                ),
                "path": f"{folder}/{entry.base_name}",
                "size_bytes": entry.size or 0,
                "is_data": entry.is_file
                and not _HADOOP_METADATA_PATTERN.fullmatch(entry.base_name),
            }
            for entry in entries
        )
        yield from map(
            pa.RecordBatch.from_pylist, map(list, batched(records, _FILES_PER_BATCH))
        )


def digest_files(storage: Storage, batches: Batches) -> Batches:
    """Read each ``path`` as a stream, and add its ``size_bytes`` and ``content_sha256``."""
    fs = storage.connect()
    for batch in batches:
        sizes, digests = [], []
        for path in batch["path"].to_pylist():
            size, digest = 0, hashlib.sha256()
            with fs.open_input_file(storage.path(path)) as file:
                while block := file.read(_BUFFER_BYTES):
                    digest.update(block)
                    size += len(block)
            sizes.append(size)
            digests.append(digest.hexdigest())
        output = batch.append_column("size_bytes", pa.array(sizes, pa.int64()))
        yield output.append_column("content_sha256", pa.array(digests, pa.string()))


def survey_blocks(storage: Storage, batches: Batches) -> Batches:
    """Compute each block's final parser state and first record boundary for every initial state.

    A block is the byte range ``[start, stop)`` of ``path``. An offset of 0 means that no record
    ends in the block.
    """
    fs = storage.connect()
    for batch in batches:
        transitions = []
        for block in batch.to_pylist():
            with fs.open_input_file(storage.path(block["path"])) as file:
                data = file.read_at(block["stop"] - block["start"], block["start"])
            data = data if block["start"] else data.removeprefix(codecs.BOM_UTF8)
            transitions.append(
                [
                    _scan_parser_state(prefix + data, block["stop"])
                    for prefix in _PARSER_STATE_PREFIXES
                ]
            )
        yield batch.append_column("outcomes", pa.array(transitions))


def cut_files(batches: Batches) -> Batches:
    """Propagate parser state through each file and split at each block's first record boundary."""
    for row in _rows(batches):
        state, offsets = 0, [0]
        for block in row.pop("blocks"):
            state, record_end = block["outcomes"][state]
            if record_end:
                offsets.append(record_end)
        offsets.append(row.pop("size_bytes"))
        yield pa.RecordBatch.from_pylist(
            [row | {"start": a, "stop": b} for a, b in pairwise(offsets)]
        )


def read_pieces(storage: Storage, batches: Batches) -> Batches:
    """Read each record-aligned split as a standalone CSV that starts with the file's header."""
    fs = storage.connect()
    splits = []
    buffered_bytes = 0
    for split in _rows(batches):
        path, start, stop = (split.pop(name) for name in ("path", "start", "stop"))
        with fs.open_input_file(storage.path(path)) as file:
            header = b"" if stop - start == file.size() else _read_header(file)
            start = max(start, len(header))
            content = header + (
                file.read_at(stop - start, start) if stop > start else b""
            )
        splits.append(split | {"content": content})
        if (
            buffered_bytes := buffered_bytes + len(content) + len(path)
        ) >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(splits)
            splits, buffered_bytes = [], 0
    if splits:
        yield pa.RecordBatch.from_pylist(splits)


def _scan_parser_state(text: bytes, stop: int) -> tuple[int, int]:
    """Return the parser state after ``text`` and the end offset of its first record (0 if none).

    ``stop`` is the file offset at which ``text`` ends.
    """
    first_record = _RECORD_PATTERN.match(text)
    tail_start = _CLOSED_QUOTES_PATTERN.match(
        text, _COMPLETE_CELLS_PATTERN.match(text).end()
    ).end()
    next_byte = text[tail_start : tail_start + 1]
    state = _PARSER_STATE_PREFIXES.index(
        next_byte if next_byte in _PARSER_STATE_PREFIXES else b"x"
    )
    return state, stop - len(text) + first_record.end() if first_record else 0


def _read_header(file: pa.NativeFile) -> bytes:
    """Read from the start of a file to the end of its first record."""
    size = 4096
    while True:
        data = file.read_at(size, 0)
        if (header := _HEADER_PATTERN.match(data)) or len(data) < size:
            return header[0] if header else data
        size *= 8


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
