"""Date helpers that jobs use to decide which partitions to read."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from farelane.functions.columns import ColumnOrName


def distinct_days(df: DataFrame, date_column: ColumnOrName) -> set[date]:
    """Collect the distinct values of a date column. The result is bounded by the date range, not the row count."""
    return {day for (day,) in df.select(date_column).distinct().collect()}


def date_filter(column: str, days: Iterable[date]) -> Column:
    """Build a date predicate that can be pushed down to Parquet to skip row groups and pages."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"`{column}` IN ({date_literals})" if date_literals else "false")


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Return each date along with the ``before`` preceding and ``after`` following days."""
    return {
        day + timedelta(offset)
        for day in days
        for offset in range(-before, after + 1)
        if 1 <= day.toordinal() + offset <= date.max.toordinal()
    }
