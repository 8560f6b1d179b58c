"""Helpers for building small synthetic test inputs and comparing results."""

import csv
import io
import math
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from orderhouse.queries import sql
from orderhouse.schema import COLUMNS_BY_NAME, RAW_SCHEMA, STAGING_SCHEMA, UPLOAD_SCHEMA
from orderhouse.sources.store import Store
from orderhouse.sources.tables import INPUT_SCHEMAS

DAY_1 = date(2026, 7, 1)
DAY_2 = date(2026, 7, 2)
DAY_3 = date(2026, 7, 3)
NOON = datetime(2026, 6, 30, 12)
INGESTION_TIMESTAMP = datetime(2026, 7, 1, 3, tzinfo=UTC)


def create_df(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing keys with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def record(**overrides):
    """Build a valid raw record. Fields with no default or override are empty strings."""
    defaults = {
        "restaurant_id": "R1",
        "order_id": "O1",
        "customer_id": "C1",
        "order_placed_at": "12:00 PM, June 30 2026",
        "total": "10",
        "source_file_name": "feed.csv",
        "load_date": DAY_1,
    }
    return dict.fromkeys(COLUMNS_BY_NAME, "") | defaults | overrides


def create_raw_df(spark, *row_overrides):
    return create_df(
        spark, (record(**overrides) for overrides in row_overrides), RAW_SCHEMA
    )


def make_staged_row(**overrides):
    defaults = {
        "restaurant_id": "R1",
        "order_id": "O1",
        "customer_id": "C1",
        "order_placed_at": NOON,
        "total": Decimal(10),
        "source_file_name": "feed.csv",
        "load_date": DAY_1,
        "loaded_at": INGESTION_TIMESTAMP,
    }
    return defaults | overrides


def create_staged_df(spark, *row_overrides):
    return create_df(
        spark,
        (make_staged_row(**overrides) for overrides in row_overrides),
        STAGING_SCHEMA,
    )


def format_csv(rows, line_terminator="\n", quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(rows)
    return buffer.getvalue()


def make_export_csv(*row_overrides, columns=tuple(COLUMNS_BY_NAME)):
    """Return CSV export text with one record per dict of field overrides."""
    header = [COLUMNS_BY_NAME[name].header for name in columns]
    return format_csv(
        [
            header,
            *(
                [record(**overrides)[name] for name in columns]
                for overrides in row_overrides
            ),
        ]
    )


def make_upload_row(upload_id, csv_text, load_date=DAY_1, file_name="orders.csv"):
    return {
        "upload_id": upload_id,
        "load_date": load_date,
        "file_name": file_name,
        "uploaded_at": INGESTION_TIMESTAMP,
        "csv_text": csv_text,
    }


def create_uploads_df(spark, *rows):
    return create_df(spark, rows, UPLOAD_SCHEMA)


def collect_rows(df, *columns):
    """Collect DataFrame rows as sorted tuples, with nulls first."""
    table = df.select(*(columns or df.columns)).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each input table registered as a view of the same name."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df, query_name, data_dir):
    """Assert that df matches the named SQL query on its output columns, and return their names."""
    cursor = connect_duckdb(data_dir).execute(sql.load(query_name))
    columns = [description[0] for description in cursor.description]
    expected = _sort_rows(cursor.fetchall())
    actual = collect_rows(df, *columns)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(map(_values_match, actual_row, expected_row)), (
            columns,
            actual_row,
            expected_row,
        )
    return columns


@contextmanager
def stopped_before_publishing():
    """Simulate a crash between writing files and committing them, and expect the job to fail."""
    with mock.patch.object(Store, "record", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            yield


def get_physical_plan(df):
    """Return the physical plan as text. This is the final plan if df has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _sort_rows(rows):
    def sort_key(value):
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
