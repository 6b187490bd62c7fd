"""Detect faulty on-board devices. Staging leaves their readings unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit

from farelane.functions.geo import is_valid_position
from farelane.functions.numbers import safe_divide
from farelane.functions.timestamps import DAY, day_of, seconds
from farelane.plans.telemetry.fleet import MAX_SPEED_KMH

# No device buffers events for this long, so a longer delay indicates a clock reset.
MAX_BUFFERING_SECONDS = 30 * DAY


def count_device_faults(events: DataFrame) -> DataFrame:
    """Count invalid readings by fault type for each vehicle and day with at least one fault.

    Dates come from the broker's receive time, because the device clock itself may be faulty.
    """
    checks = {
        "without_position": ~coalesce(is_valid_position(), lit(False)),
        "impossible_speed": ~col("speed_kmh").between(0, MAX_SPEED_KMH),
        "negative_passengers": col("passengers_estimated") < 0,
        "clock_ahead": col("event_time") > col("received_at"),
        "clock_reset": col("received_at") - col("event_time")
        > seconds(MAX_BUFFERING_SECONDS),
    }
    faulty_count = count_if(greatest(*checks.values()))
    return (
        events.groupBy("vehicle_id", day_of("received_at").alias("received_date"))
        .agg(
            count("*").alias("events_count"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
            safe_divide(faulty_count, count("*")).alias("faulty_share"),
        )
        .filter("faulty_share > 0")
    )
