"""Schema parsing and validation helpers."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when a source is missing declared columns."""


@cache
def schema_of(columns: str) -> StructType:
    """Parse a DDL column list into a schema."""
    return StructType.fromDDL(columns)


def require_columns(actual: StructType, expected: StructType, source_name: str) -> None:
    """Raise on missing columns, including nested ones, which the Parquet reader would silently fill with nulls."""
    missing = [name for name in expected.names if name not in actual.names]
    if missing:
        raise SchemaError(
            f"{source_name} lacks the declared column(s) {', '.join(missing)}"
        )
    for field in expected:
        actual_type = actual[field.name].dataType
        if isinstance(field.dataType, StructType) and isinstance(
            actual_type, StructType
        ):
            require_columns(actual_type, field.dataType, f"{source_name}.{field.name}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")
