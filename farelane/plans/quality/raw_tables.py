"""Data quality checks on the raw tables, before any cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from farelane.functions.numbers import safe_divide
from farelane.functions.timestamps import DAY, HOUR, MINUTE, day_of, seconds
from farelane.sources.raw import PAYMENTS, POSITIONS, RIDES, ROUTES, RawTable

# Valid values for the source system's categorical columns.
ALLOWED_VALUES = {
    ROUTES: {"vehicle_type": ("bus", "tram", "metro")},
    PAYMENTS: {
        "payment_method": ("card", "sbp", "wallet"),
        "status": ("success", "failed", "pending"),
    },
}
# Each table's event time column, and the thresholds that its arrival delay is compared against.
EVENT_TIME_COLUMNS = {
    RIDES: "start_time",
    PAYMENTS: "created_at",
    POSITIONS: "event_time",
}
LATENESS_THRESHOLDS = (MINUTE, 10 * MINUTE, HOUR, DAY, 2 * DAY, 7 * DAY, 28 * DAY)


def find_duplicate_natural_keys(table: RawTable, df: DataFrame) -> DataFrame:
    """Find duplicate natural keys. More than one variant indicates a conflict, not just a redelivery."""
    id_column, *snapshot_columns = table.key
    compare_columns = [
        name for name in df.columns if name in table.key or name != table.arrival
    ]
    return (
        df.filter(isnotnull(id_column))
        .groupBy(*compare_columns)
        .count()
        .groupBy(*table.key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
        .filter("row_count > 1")
        .select(
            lit(table.name).alias("table_name"),
            col(id_column).cast("string").alias("key_value"),
            (
                col(snapshot_columns[0])
                if snapshot_columns
                else lit(None).cast("timestamp_ntz")
            ).alias("snapshot_ts"),
            "row_count",
            "variants",
        )
    )


def count_missing_values_by_day(table: RawTable, df: DataFrame) -> DataFrame:
    """Count total rows and nulls for each required column and arrival date."""
    null_counts = [
        struct(
            lit(name).alias("column_name"), count_if(isnull(name)).alias("null_rows")
        )
        for name in table.required
    ]
    return (
        df.groupBy(day_of(table.arrival).alias("arrival_date"))
        .agg(count("*").alias("row_count"), array(*null_counts).alias("nulls"))
        .select("*", inline("nulls"))
        .selectExpr(
            f"'{table.name}' AS table_name",
            "column_name",
            "arrival_date",
            "row_count",
            "null_rows",
        )
    )


def find_disallowed_values(table: RawTable, df: DataFrame) -> DataFrame:
    """Return non-null values that don't exactly match a column's allowed values, with row counts."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            when(~col(name).isin(*allowed), col(name)).alias("bad_value"),
        )
        for name, allowed in ALLOWED_VALUES[table].items()
    ]
    return (
        df.select(inline(array(*checks)))
        .filter("bad_value IS NOT NULL")
        .groupBy(lit(table.name).alias("table_name"), "column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def count_late_arrivals(table: RawTable, df: DataFrame) -> DataFrame:
    """Count the rows whose delay from event time to arrival exceeds each lateness threshold.

    These are the rows that a watermark of that length would drop, or a reporting cutoff would miss.
    """
    delay = col(table.arrival) - col(EVENT_TIME_COLUMNS[table])
    late_counts = [
        struct(
            lit(threshold).alias("wait_sec"),
            count_if(col("delay") > seconds(threshold)).alias("late_rows"),
        )
        for threshold in LATENESS_THRESHOLDS
    ]
    return (
        df.select(delay.alias("delay"))
        .agg(count("delay").alias("row_count"), array(*late_counts).alias("late"))
        .select(lit(table.name).alias("table_name"), inline("late"), "row_count")
        .withColumn("late_share", safe_divide("late_rows", "row_count"))
    )
