"""Report how each distinct raw number, distance or timestamp string is parsed for staging.

Raw values are grouped and counted before parsing, so each distinct value is parsed only once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from orderhouse.functions.cells import OVERFLOW
from orderhouse.operators.staging import parse_cells
from orderhouse.schema import COLUMNS_BY_NAME, SOURCE_COLUMNS, ColumnKind, SourceColumn


def clean_numbers(records: DataFrame) -> DataFrame:
    """Return the parse outcome and value for each distinct raw amount, rating and duration."""
    numeric_columns = [
        column for column in SOURCE_COLUMNS if column.kind is ColumnKind.NUMBER
    ]
    raw_values = records.unpivot(
        [], [column.name for column in numeric_columns], "column_name", "raw_value"
    )
    widest_column = max(numeric_columns, key=lambda column: column.data_type.precision)
    limits = ", ".join(
        f"'{column.name}', {10 ** (column.data_type.precision - column.data_type.scale)}"
        for column in numeric_columns
    )
    is_overflow = f"abs(value) >= map({limits})[column_name]"
    return _parse_spellings(raw_values, widest_column).selectExpr(
        "column_name",
        "raw_value",
        f"if({is_overflow}, '{OVERFLOW}', outcome) AS outcome",
        f"if({is_overflow}, NULL, value) AS parsed_value",
        "row_count",
    )


def clean_distance(records: DataFrame) -> DataFrame:
    """Return the parse outcome and value in kilometres for each distinct raw distance."""
    raw_values = records.selectExpr("distance AS raw_value")
    parsed = _parse_spellings(raw_values, COLUMNS_BY_NAME["distance"])
    return parsed.selectExpr(
        "raw_value", "outcome", "value AS distance_km", "row_count"
    )


def clean_order_time(records: DataFrame) -> DataFrame:
    """Return the parse outcome, wall-clock time, date and hour for each distinct raw order time."""
    raw_values = records.selectExpr("order_placed_at AS raw_value")
    return _parse_spellings(raw_values, COLUMNS_BY_NAME["order_placed_at"]).selectExpr(
        "raw_value",
        "outcome",
        "value AS placed_at",
        "date(value) AS order_date",
        "hour(value) AS order_hour",
        "row_count",
    )


def _parse_spellings(raw_values: DataFrame, column_spec: SourceColumn) -> DataFrame:
    """Count identical rows and parse their ``raw_value`` according to ``column_spec``."""
    value_counts = raw_values.groupBy(raw_values.columns).agg(
        count("*").alias("row_count")
    )
    return parse_cells(
        value_counts, [replace(column_spec, name="raw_value")]
    ).selectExpr(
        *value_counts.columns,
        "raw_value_value AS value",
        "coalesce(raw_value_rule, if(raw_value_value IS NULL, 'blank', 'ok')) AS outcome",
    )
