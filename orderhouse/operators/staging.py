"""Parse raw string records into typed staging rows and report cell-level validation errors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collate,
    count,
    current_timestamp,
    explode,
    expr,
    lit,
    str_to_map,
)

from orderhouse.functions import cells
from orderhouse.schema import LINEAGE_COLUMNS, SOURCE_COLUMNS, ColumnKind, SourceColumn

# Columns that had a narrower type in an earlier staging schema.
WIDENED_COLUMNS = ("items_in_order", "customer_id")

_VALIDATED_COLUMNS = [
    column for column in SOURCE_COLUMNS if column.max_length or not column.is_text
]


def map_source_columns(df: DataFrame) -> DataFrame:
    """Rename columns from their CSV headers to their staging names."""
    return df.withColumnsRenamed(
        {column.header: column.name for column in SOURCE_COLUMNS}
    )


def normalize_empty_text(records: DataFrame) -> DataFrame:
    """Convert empty notes to null. Ids and labels keep ``''``, and nothing is trimmed."""
    note_columns = [
        column.name for column in SOURCE_COLUMNS if column.kind is ColumnKind.NOTE
    ]
    return records.withColumns(
        {name: expr(f"nullif({name}, '')") for name in note_columns}
    )


def add_audit_time(
    df: DataFrame, column_name: str, at: datetime | None = None
) -> DataFrame:
    """Add an audit timestamp column set to ``at``, or to the current timestamp by default."""
    return df.withColumn(column_name, current_timestamp() if at is None else lit(at))


def parse_cells(records: DataFrame, columns: Sequence[SourceColumn]) -> DataFrame:
    """Add each column's violated rule as ``<name>_rule`` and, unless text, its ``<name>_value``."""
    value_exprs = (
        f"{cells.value(c)} AS {c.name}_value" for c in columns if not c.is_text
    )
    rule_exprs = (
        f"{cells.violated_rule_sql(c, f'{c.name}_value')} AS {c.name}_rule"
        for c in columns
    )
    return records.selectExpr("*", *value_exprs).selectExpr("*", *rule_exprs)


def validate_records(records: DataFrame) -> DataFrame:
    """Parse every cell and list violations in ``reasons`` as 'column:rule,...' (``''`` if none)."""
    reasons = ", ".join(
        f"'{column.name}:' || {column.name}_rule" for column in _VALIDATED_COLUMNS
    )
    # Use a generator to block predicate pushdown. Catalyst would push a filter on a plain column
    # below the parsing step, duplicating every rule expression.
    pushdown_barrier = f"explode(array(concat_ws(',', {reasons}))) AS reasons"
    return parse_cells(records, _VALIDATED_COLUMNS).selectExpr("*", pushdown_barrier)


def select_staging_columns(parsed: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the staging columns from parsed records, followed by any extra SQL expressions."""
    value_exprs = (
        c.name if c.is_text else f"{c.name}_value AS {c.name}" for c in SOURCE_COLUMNS
    )
    return normalize_empty_text(
        parsed.selectExpr(*value_exprs, *LINEAGE_COLUMNS, *extra_exprs)
    )


def stage_orders(records: DataFrame) -> DataFrame:
    """Cast records to staging types without a shuffle. Unparseable cells are nulled and counted."""
    bad_cell_count = " + ".join(
        f"int({column.name}_rule IS NOT NULL)" for column in _VALIDATED_COLUMNS
    )
    return select_staging_columns(
        parse_cells(records, _VALIDATED_COLUMNS), f"{bad_cell_count} AS bad_cells"
    )


def schema_violations(records: DataFrame) -> DataFrame:
    """Count invalid cells by load date, column and rule."""
    return (
        validate_records(records)
        .filter("reasons <> ''")
        .select(
            "load_date", explode(str_to_map("reasons")).alias("column_name", "rule")
        )
        .groupBy("load_date", "column_name", "rule")
        .agg(count("*").alias("row_count"))
    )


def widen_staging_columns(staging: DataFrame) -> DataFrame:
    """Cast any ``WIDENED_COLUMNS`` present in the table to string."""
    existing_columns = [name for name in WIDENED_COLUMNS if name in staging.columns]
    return staging.withColumns(
        {name: col(name).cast("string") for name in existing_columns}
    )


def ignore_case_and_padding(staging: DataFrame) -> DataFrame:
    """Apply a collation that ignores case and trailing spaces to the text columns.

    Checks and marts then compare ids, statuses and partners the way many SQL databases do.
    """
    text_columns = [
        column.name for column in SOURCE_COLUMNS if column.kind is ColumnKind.TEXT
    ]
    return staging.withColumns(
        {name: collate(name, "UTF8_LCASE_RTRIM") for name in text_columns}
    )
