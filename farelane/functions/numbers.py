"""Decimal types used in the warehouse, with exact sum and mean aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, expr, stddev_pop, try_divide, when

from farelane.functions.columns import ColumnOrName, as_column

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
SPEED = "decimal(6,2)"
DEGREES = "decimal(9,6)"
MEAN_PASSENGERS = "decimal(10,2)"

# Spark adds 10 digits of precision to a decimal sum and uses a long accumulator if the result has at most 18.
# This is the widest type that keeps that optimization, with headroom for 1e12 rows at the maximum speed.
_SPEED_SUM_TYPE = "decimal(8,2)"


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def speed_total(speed_col: str = "speed_kmh") -> Column:
    """Return the exact sum of the non-null speeds."""
    return expr(f"sum(CAST({speed_col} AS {_SPEED_SUM_TYPE}))")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is null or zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_mean(total: Column, count: Column, decimal_type: str) -> Column:
    """Return ``total / count`` rounded once, half away from zero, or null if it overflows ``decimal_type``.

    ``F.avg`` already rounds decimals, and double rounding can be off by one in the last digit.
    """
    return try_divide(total.cast(MONEY_TOTAL), count).try_cast(decimal_type)


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the weighted mean of a decimal column with scale 2, ignoring null values.

    The sum and division use decimals, so equal means produce identical doubles regardless of partitioning.
    """
    weighted_sum = F.sum(col(value_col) * col(weight_col)).cast(MONEY_TOTAL)
    total_weight = F.sum(when(col(value_col).isNotNull(), col(weight_col)))
    return try_divide(weighted_sum, total_weight).cast("double")


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (where ``F.corr`` fails)."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
