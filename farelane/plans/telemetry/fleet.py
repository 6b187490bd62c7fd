"""Fleet metrics: distance travelled, speed and vehicle bunching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hour,
    lit,
    percentile_approx,
    when,
)

from farelane.functions.geo import distance_km, is_valid_position
from farelane.functions.timestamps import (
    HOUR,
    MINUTE,
    day_of,
    floor_time,
    descending_time_key,
)
from farelane.operators.ordered import OrderedGroups
from farelane.operators.proximity import count_points_with_neighbours
from farelane.operators.survivors import deduplicate_by_key

# A longer interval between events is a signal gap; the distance travelled during it is unknown.
MAX_REPORT_INTERVAL_SECONDS = 300
# Maximum plausible speed; a segment that implies a higher one is treated as a GPS jump.
MAX_SPEED_KMH = 150
BUNCHING_RADIUS_KM = 0.3

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500


def daily_distance(events: DataFrame) -> DataFrame:
    """Compute daily distance per vehicle. Signal gaps and GPS jumps are excluded and counted separately."""
    group_keys = ("vehicle_id", "service_date")
    positions = events.filter(is_valid_position()).select(
        "vehicle_id",
        day_of("event_time").alias("service_date"),
        "event_time",
        "event_id",
        "latitude",
        "longitude",
    )
    ordered = OrderedGroups.of(positions, group_keys, ["event_time", "event_id"])
    segments = ordered.with_previous("previous", ["latitude", "longitude"]).rows.select(
        *group_keys,
        expr(
            "double(CAST(event_time - previous.event_time AS decimal(18,6))) AS seconds"
        ),
        distance_km(
            "previous.latitude", "previous.longitude", "latitude", "longitude"
        ).alias("km"),
    )
    segment_type = (
        when(col("seconds") > MAX_REPORT_INTERVAL_SECONDS, "gap")
        .when(col("seconds") == 0, "instant")
        .when(col("km") * HOUR > col("seconds") * MAX_SPEED_KMH, "jump")
        .otherwise("driven")
    )
    return segments.groupBy(*group_keys).agg(
        count("*").alias("located_events"),
        count_if(segment_type == "gap").alias("gaps"),
        count_if(segment_type == "jump").alias("jumps"),
        coalesce(F.sum(when(segment_type == "driven", col("km"))), lit(0.0)).alias(
            "distance_km"
        ),
    )


def detect_bunching(events: DataFrame) -> DataFrame:
    """Count the vehicle-minutes spent near another vehicle on the same route, per route number and day."""
    positions = events.filter(is_valid_position()).select(
        "vehicle_id",
        floor_time("event_time", MINUTE).alias("minute"),
        "event_time",
        "event_id",
        "route_number",
        "latitude",
        "longitude",
    )
    latest_positions = deduplicate_by_key(
        positions,
        ["vehicle_id", "minute"],
        ["event_id"],
        descending_time_key("event_time"),
    )
    in_service = latest_positions.filter("route_number IS NOT NULL")
    return (
        count_points_with_neighbours(
            in_service, ["route_number", "minute"], BUNCHING_RADIUS_KM
        )
        .groupBy("route_number", day_of("minute").alias("service_date"))
        .agg(
            F.sum("points").alias("vehicle_minutes"),
            F.sum("neighboured").alias("bunched_minutes"),
        )
    )


def speed_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p15, median and p85 (free-flow) speeds of moving vehicles per route number and hour."""
    percentiles = (15, 50, 85)
    quantiles = percentile_approx(
        "speed_kmh", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        events.filter("route_number IS NOT NULL AND speed_kmh > 0")
        .groupBy("route_number", hour("event_time").alias("hour"))
        .agg(
            count("*").alias("moving_events"),
            *(
                quantiles[i].alias(f"p{percentile}_kmh")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
