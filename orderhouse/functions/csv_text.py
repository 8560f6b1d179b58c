"""Parse a column of CSV text into records and cells.

Spark's CSV reader applies one schema to all files in a scan and treats empty cells as missing.
Export schemas vary by file, and an empty id must be distinguishable from a missing one, so the
text is parsed with regular expressions instead. All quantifiers are possessive, so matching takes
linear time and constant stack space regardless of cell length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
)

# A quote opens a quoted section only at the start of a cell; elsewhere it is a literal character.
CELL_PATTERN = r'(?:"[^"]*+"?+)*+[^,\r\n]*+'
# A record cannot start at a leading byte order mark or a line terminator.
_RECORD_PATTERN = rf"(?!\A\x{{FEFF}})(?=[^\r\n]){CELL_PATTERN}(?:,{CELL_PATTERN})*+"
# Captures the contents of a well-formed quoted cell, falling back to the raw cell text.
_CELL_CONTENT_PATTERN = (
    rf',"?((?<=,")(?:[^"]++|"")*+(?="(?:,|\z))|(?<=,){CELL_PATTERN})'
)


def extract_records(text: Column) -> Column:
    """Extract all records from a file's text, header first, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def escaped_cells(record: Column) -> Column:
    """Split a record into cells and strip their outer quotes. Inner quotes remain doubled."""
    return regexp_extract_all(concat(lit(","), record), lit(_CELL_CONTENT_PATTERN), 1)


def unescape_sql(cell_sql: str) -> str:
    """Return SQL that unescapes the doubled quotes in a cell."""
    return f"""replace({cell_sql}, '""', '"')"""


def extract_escaped_header(text: Column) -> Column:
    """Return the escaped cells of a file's first record, or an empty array if there is none."""
    header_records = array_remove(array(regexp_extract(text, _RECORD_PATTERN, 0)), "")
    return flatten(transform(header_records, escaped_cells))
