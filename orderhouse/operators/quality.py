"""Report-only data quality checks on staging. They never modify rows or fail a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    explode,
    get,
    lit,
    sequence,
    to_date,
    when,
)

from orderhouse.functions.measures import total_discount
from orderhouse.functions.text import is_blank
from orderhouse.schema import MONEY, MONEY_SUM, SOURCE_COLUMNS, SOURCE_NAMES, ColumnKind
from orderhouse.session import single_row_df

# Row-level flag names for each check, keyed by the column they validate.
MISSING_FLAGS = {
    "order_id": "missing_order_id",
    "restaurant_id": "missing_restaurant_id",
    "customer_id": "missing_customer_id",
    "order_placed_at": "missing_order_time",
}
RANGE_FLAGS = {
    "total": "negative_total",
    "bill_subtotal": "negative_bill_subtotal",
    "distance": "negative_distance",
    "rating": "invalid_rating",
}
_FLAGS = (*MISSING_FLAGS.values(), *RANGE_FLAGS.values())


def flag_quality(staging: DataFrame) -> DataFrame:
    """Add flags for missing fields and out-of-range values. Nulls pass the range checks."""
    return staging.withColumns(
        {
            "missing_order_id": is_blank("order_id"),
            "missing_restaurant_id": is_blank("restaurant_id"),
            "missing_customer_id": is_blank("customer_id"),
            "missing_order_time": F.expr("order_placed_at IS NULL"),
            "negative_total": F.expr("(total < 0) IS TRUE"),
            "negative_bill_subtotal": F.expr("(bill_subtotal < 0) IS TRUE"),
            "negative_distance": F.expr("(distance < 0) IS TRUE"),
            "invalid_rating": F.expr("(rating NOT BETWEEN 0 AND 5) IS TRUE"),
        }
    )


def dq_flagged_rows(staging: DataFrame) -> DataFrame:
    """Return rows with any quality flag set, along with their source file."""
    id_columns = ("order_id", "restaurant_id", "customer_id")
    flagged = flag_quality(staging).filter(" OR ".join(_FLAGS))
    return flagged.select(*id_columns, "load_date", "source_file_name", *_FLAGS)


def load_summary(staging: DataFrame) -> DataFrame:
    """Count staged rows per load date and source file."""
    return _count_by(staging, "row_count", "load_date", "source_file_name")


def dq_rows_by_load_date(staging: DataFrame) -> DataFrame:
    """Count rows per load date, newest first."""
    return _count_by(staging, "row_count", "load_date").orderBy(desc("load_date"))


def dq_duplicate_orders(staging: DataFrame) -> DataFrame:
    """Find duplicate order ids within or across loads. Null ids form one group."""
    return _count_by(staging, "duplicate_count", "order_id").filter(
        "duplicate_count > 1"
    )


def dq_missing_fields(staging: DataFrame) -> DataFrame:
    """Count missing values per critical field. Counts are null for an empty table."""
    count_exprs = (
        f"sum(int({flag})) AS null_{name}_count" for name, flag in MISSING_FLAGS.items()
    )
    return flag_quality(staging).selectExpr(*count_exprs)


def dq_numeric_ranges(staging: DataFrame) -> DataFrame:
    """Count rows that fail each range check. Counts are null for an empty table."""
    count_exprs = (f"sum(int({flag})) AS {flag}_count" for flag in RANGE_FLAGS.values())
    return flag_quality(staging).selectExpr(*count_exprs)


def dq_status_distribution(staging: DataFrame) -> DataFrame:
    """Count rows per order status, most frequent first."""
    return _distribution(staging, "order_status")


def dq_partner_distribution(staging: DataFrame) -> DataFrame:
    """Count rows per delivery partner, most frequent first."""
    return _distribution(staging, "delivery")


def quality_report(staging: DataFrame) -> DataFrame:
    """Combine the six checks into one table of ``check_name``, ``item`` and ``row_count``.

    Five share one scan and a small aggregate; only the duplicate check needs its own shuffle.
    """
    flag_checks = [
        ("missing_field", f"'{name}'", flag) for name, flag in MISSING_FLAGS.items()
    ]
    flag_checks += [
        ("numeric_range", f"'{name}'", flag) for name, flag in RANGE_FLAGS.items()
    ]
    distribution_checks = [
        ("rows_by_load_date", "string(load_date)", "row_count"),
        ("order_status", "order_status", "row_count"),
        ("delivery", "delivery", "row_count"),
    ]
    counts = (
        flag_quality(staging)
        .groupBy("load_date", "order_status", "delivery")
        .agg(
            F.count("*").alias("row_count"),
            *(count_if(flag).alias(flag) for flag in _FLAGS),
        )
        .select(_report_rows(distribution_checks + flag_checks))
    )
    zero_counts = single_row_df(staging.sparkSession).select(
        _report_rows([(check, item, "0L") for check, item, _ in flag_checks])
    )
    duplicates = dq_duplicate_orders(staging).select(
        _report_rows([("duplicate_order", "order_id", "duplicate_count")])
    )
    grouped = counts.unionByName(zero_counts).groupBy("check_name", "item")
    return grouped.agg(F.sum("row_count").alias("row_count")).unionByName(duplicates)


def dq_column_profile(staging: DataFrame) -> DataFrame:
    """Profile each source column: null, blank and exact distinct counts, and maximum length.

    Counting by column and value in a single scan pre-aggregates skewed values before the shuffle
    and distributes high-cardinality columns across all tasks.
    """
    null_text = "string(NULL)"
    null_number = f"cast(NULL AS {MONEY.simpleString()})"
    stack_rows = []
    for position, column in enumerate(SOURCE_COLUMNS):
        text_expr = f"string({column.name})"
        number_expr = null_number
        if column.kind in (ColumnKind.NUMBER, ColumnKind.DISTANCE):
            text_expr = null_text
            number_expr = f"cast({column.name} AS {MONEY.simpleString()})"
        stack_rows.append(f"{position}, {text_expr}, {number_expr}")
    unpivoted = staging.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (pos, text, number)"
    )
    zero_counts = staging.sparkSession.range(
        0, len(stack_rows), numPartitions=1
    ).selectExpr("int(id) AS pos", "0L AS row_count")
    return (
        _count_by(unpivoted, "row_count", "pos", "text", "number")
        .unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("absent", F.expr("text IS NULL AND number IS NULL"))
        .groupBy(get(lit(list(SOURCE_NAMES)), "pos").alias("column_name"))
        .agg(
            F.expr("sum(if(absent, row_count, 0)) AS null_count"),
            F.expr("sum(if(ltrim(text) = '', row_count, 0)) AS blank_count"),
            F.expr("count_if(NOT absent) AS distinct_count"),
            F.expr("max(char_length(text)) AS max_length"),
        )
        .withColumn(
            "max_length", when(_is_text_column("column_name"), col("max_length"))
        )
    )


def dq_bill_mismatches(staging: DataFrame) -> DataFrame:
    """Find rows whose total does not equal subtotal plus packaging minus discounts, to the cent."""
    expected = (
        F.expr("bill_subtotal + coalesce(packaging_charges, 0)") - total_discount()
    )
    return staging.filter(col("total") != expected).select(
        "order_id",
        "restaurant_id",
        "load_date",
        "total",
        expected.cast(MONEY_SUM).alias("expected_total"),
        (col("total") - expected).cast(MONEY_SUM).alias("difference"),
    )


def dq_load_calendar(staging: DataFrame) -> DataFrame:
    """Report missed loads and order arrival lag for every date from the first load to the last."""
    count_exprs = {
        "row_count": "count(*)",
        "late_rows": "count_if(lag_days > 1)",
        "future_rows": "count_if(lag_days < 0)",
        "undated_rows": "count_if(lag_days IS NULL)",
    }
    loads = (
        staging.withColumn(
            "lag_days", datediff("load_date", to_date("order_placed_at"))
        )
        .groupBy("load_date")
        .agg(
            *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
            F.max("lag_days").alias("max_lag_days"),
        )
    )
    # Fill date gaps by extending each load to the day before the next one. The unpartitioned
    # window only processes one row per date.
    range_end = F.expr(
        "coalesce(lead(load_date) OVER (ORDER BY load_date) - 1, load_date)"
    )
    date_ranges = loads.withColumn("last_day", range_end)
    return (
        date_ranges.withColumn("day", explode(sequence("load_date", "last_day")))
        .selectExpr(
            "day",
            "day > load_date AS missed",
            *(f"if(day = load_date, {name}, 0) AS {name}" for name in count_exprs),
            "if(day = load_date, max_lag_days, NULL) AS max_lag_days",
        )
        .withColumnRenamed("day", "load_date")
    )


def reconcile_layers(
    records: DataFrame, staging: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count each layer's rows and the unmatched order ids between adjacent layers, per load date.

    The layers are unioned and aggregated rather than joined, so duplicate ids cause no fan-out.
    """
    keys = ("load_date", "order_id")
    is_eligible = "int(restaurant_id IS NOT NULL AND customer_id IS NOT NULL)"
    layers = (
        records.selectExpr(*keys, "1", "0", "0", "0"),
        staging.selectExpr(*keys, "0", "1", is_eligible, "0"),
        facts.selectExpr(*keys, "0", "0", "0", "1"),
    )
    count_columns = ("raw_rows", "staged_rows", "eligible_rows", "fact_rows")
    sums = [F.sum(name).alias(name) for name in count_columns]

    def count_unmatched(present_in: str, missing_from: str) -> Column:
        return F.expr(
            f"count_if(order_id IS NOT NULL AND {present_in} > 0 AND {missing_from} = 0)"
        )

    unioned = reduce(
        DataFrame.unionByName, (layer.toDF(*keys, *count_columns) for layer in layers)
    )
    per_order = unioned.groupBy(*keys).agg(*sums)
    return per_order.groupBy("load_date").agg(
        *sums,
        count_unmatched("raw_rows", "staged_rows").alias("raw_not_staged"),
        count_unmatched("staged_rows", "raw_rows").alias("staged_not_raw"),
        count_unmatched("eligible_rows", "fact_rows").alias("eligible_not_in_facts"),
        count_unmatched("fact_rows", "eligible_rows").alias("facts_not_eligible"),
    )


def _count_by(df: DataFrame, alias: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(alias))


def _distribution(staging: DataFrame, column: str) -> DataFrame:
    return _count_by(staging, "order_count", column).orderBy(
        desc("order_count"), column
    )


def _report_rows(checks: list[tuple[str, str, str]]) -> Column:
    structs = ", ".join(
        f"struct('{check}' AS check_name, {item} AS item, {count} AS row_count)"
        for check, item, count in checks
    )
    return F.expr(f"inline(array({structs}))")


def _is_text_column(name: str) -> Column:
    return col(name).isin([column.name for column in SOURCE_COLUMNS if column.is_text])
