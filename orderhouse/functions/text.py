"""Predicates and helpers for ids, labels and item lists."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract_all, translate

# Matches one '<quantity> x <item name>' entry in a list such as '2 x Slaw, 1 x Fig Tart'.
_ITEM_ENTRY = r"(?:^|,) *+(\d{1,6}) x ([^,]*[^, ])"


def is_blank(col_name: str) -> Column:
    """Check whether a string column is null, empty or only spaces. Never evaluates to null."""
    return expr(f"{col_name} IS NULL OR ltrim({col_name}) = ''")


def all_non_blank(*col_names: str) -> Column:
    """Check that no given column is blank, in a form that allows Parquet predicate pushdown."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL AND ltrim({name}) <> ''" for name in col_names
        )
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_item_names(items_col: str) -> Column:
    """Extract the item name of each well-formed entry, preserving order and duplicates."""
    return regexp_extract_all(items_col, lit(_ITEM_ENTRY), 2)


def extract_item_quantities(items_col: str) -> Column:
    """Extract item quantities, aligned by position with ``extract_item_names``."""
    return regexp_extract_all(items_col, lit(_ITEM_ENTRY), 1).cast("array<bigint>")
