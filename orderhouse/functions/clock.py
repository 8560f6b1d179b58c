"""Date and time helpers for wall-clock order timestamps.

Order timestamps have no time zone. Functions such as ``date_trunc`` and ``unix_timestamp`` would
apply the session time zone and shift values in a daylight-saving gap; these helpers avoid that.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, weekday

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def time_slot(timestamp_col: str, minutes: int) -> Column:
    """Return the index of the tumbling window of length ``minutes`` containing the timestamp."""
    return expr(f"({timestamp_col} - {_ORIGIN}) div INTERVAL '{minutes}' MINUTE")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal suitable for Parquet predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1
