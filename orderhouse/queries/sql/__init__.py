"""Independent DuckDB SQL reference queries that provide expected results for the tests.

``<query>.sql`` reads the input tables by name. ``{{name}}`` expands to the contents of
``parts/<name>.sql``. ``<query>_values.sql`` returns all columns except the generated keys.
"""

from __future__ import annotations

import re
from importlib.resources import files

from orderhouse.schema import SOURCE_COLUMNS


def sql_query_names() -> set[str]:
    """Return the query names that ``load`` accepts."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def load(name: str) -> str:
    """Load a query's SQL and expand its shared fragment placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: _sql_fragment(match[1]), template)


def _sql_fragment(name: str) -> str:
    if name != "source_columns":
        return load(f"parts/{name}")
    values_sql = ", ".join(
        f"({position}, '{column.name}', '{column.header}', '{column.kind.name.lower()}', "
        f"{column.max_length or 'NULL'}, {getattr(column.data_type, 'precision', 'NULL')})"
        for position, column in enumerate(SOURCE_COLUMNS)
    )
    return f"FROM (VALUES {values_sql}) AS listed (place, name, header, kind, max_length, digits)"
