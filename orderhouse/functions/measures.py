"""Business definitions and aggregates shared by marts, reports and streams.

The ``_sql`` variants exist because the marts are also published as catalog views.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from orderhouse.schema import DISCOUNT_COLUMNS, MONEY_SUM

# The status of a completed order, and the threshold in minutes above which a rider wait is high.
DELIVERED = "Delivered"
HIGH_WAIT_MINUTES = 10


def mean_sql(value_sql: str) -> str:
    """Return SQL for the mean of a scale-2 decimal as a double, ignoring nulls.

    Values are scaled to whole hundredths, which sum exactly as doubles. This keeps the result
    independent of partitioning and is about twice as fast as summing a high-precision decimal.
    """
    return f"try_divide(sum(rint(double({value_sql}) * 100)), 100 * count({value_sql}))"


def rate_pct_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to two places; null if ``denominator`` is 0."""
    basis_points = (
        f"(20000L * {numerator} + {denominator}) div (2L * nullif({denominator}, 0))"
    )
    return f"cast({basis_points} * 0.01 AS decimal(10, 2))"


def mean(value_sql: str) -> Column:
    """Return the ``mean_sql`` expression as a Column."""
    return expr(mean_sql(value_sql))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts or partial sums and cast the result to the money type used in reports."""
    return F.sum(amount).cast(MONEY_SUM)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return ``money_sum``, defaulting to 0 for groups with no non-null values."""
    return coalesce(money_sum(amount), lit(0).cast(MONEY_SUM))


def total_discount() -> Column:
    """Sum an order's four discount columns, treating nulls as 0."""
    return expr(" + ".join(f"coalesce({name}, 0)" for name in DISCOUNT_COLUMNS))


def valid_rating() -> Column:
    """Return the order's rating if it is between 0 and 5 inclusive, otherwise null."""
    return when(col("rating").between(0, 5), col("rating"))
