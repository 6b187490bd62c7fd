"""Exact medians without shuffling all of a group's rows to one task.

Rows are first counted per value, so a hot key is reduced to a histogram before a single task processes it.
This suits low-cardinality values, such as durations in seconds or readings with two decimals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, when

from farelane.functions.numbers import safe_divide


def summarize_with_median(
    df: DataFrame, key: Sequence[str], value_column: str, times: str | None = None
) -> DataFrame:
    """Return the ``count``, ``mean``, ``min``, ``max`` and exact ``median`` of the non-null values per key.

    ``times`` names an optional frequency weight column: the number of observations each row represents.
    For an even count, the median is the mean of the two middle values.
    """
    frequency = F.sum(times) if times else count("*")
    histogram = (
        df.filter(isnotnull(value_column))
        .groupBy(*key, value_column)
        .agg(frequency.alias("times"))
    )
    window = Window.partitionBy(*key)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("times").over(window.orderBy(value_column)),
            "total": F.sum("times").over(window),
        }
    )
    is_median_bin = expr("2 * up_to >= total AND 2 * (up_to - times) <= total")
    return cumulative.groupBy(*key).agg(
        F.sum("times").alias("count"),
        safe_divide(F.sum(col(value_column) * col("times")), F.sum("times")).alias(
            "mean"
        ),
        F.min(value_column).alias("min"),
        F.max(value_column).alias("max"),
        avg(when(is_median_bin, col(value_column).cast("double"))).alias("median"),
    )
