"""Helpers for working with columns and column names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def zero_if_null(col_name: str) -> Column:
    """Replace nulls with zero and keep the column name, e.g. for counts after an outer join."""
    return coalesce(col_name, lit(0)).alias(col_name)
