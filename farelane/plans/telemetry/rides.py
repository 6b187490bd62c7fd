"""Ride metrics derived from vehicle position events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, struct, when

from farelane.functions.geo import is_valid_position
from farelane.functions.numbers import safe_divide, speed_total
from farelane.functions.timestamps import descending_time_key, seconds
from farelane.operators.spans import join_span_summaries
from farelane.plans.telemetry.places import MAP_CELLS_PER_DEGREE, map_cell

# A GPS fix older than this is too stale to use as the vehicle's position.
MAX_FIX_AGE_SECONDS = 120


def _to_time_points(events: DataFrame) -> DataFrame:
    return events.withColumnsRenamed(
        {"vehicle_id": "vehicle_id_nk", "event_time": "at"}
    )


def readings_during_rides(fact_ride: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the vehicle's mean speed and peak passenger count during each completed ride."""
    ride_spans = fact_ride.filter(
        "vehicle_id_nk IS NOT NULL AND is_completed"
    ).selectExpr(
        "ride_id_nk", "vehicle_id_nk", "start_ts AS span_start", "end_ts AS span_end"
    )
    partial_aggs = [
        count("*").alias("events"),
        count("speed_kmh").alias("speeds"),
        speed_total().alias("speed_total"),
        F.max("passengers_estimated").alias("passengers"),
    ]
    return (
        join_span_summaries(
            ride_spans, _to_time_points(events), "vehicle_id_nk", partial_aggs
        )
        .groupBy("ride_id_nk", "vehicle_id_nk")
        .agg(
            coalesce(F.sum("events"), lit(0)).alias("events_count"),
            safe_divide(F.sum("speed_total"), F.sum("speeds")).alias("avg_speed_kmh"),
            F.max("passengers").alias("max_passengers"),
        )
    )


def origin_destination_flows(fact_ride: DataFrame, events: DataFrame) -> DataFrame:
    """Count rides between map cells, using the vehicle's latest position as of each ride's start and end."""
    endpoint_spans = (
        fact_ride.filter("vehicle_id_nk IS NOT NULL AND end_ts >= start_ts")
        .selectExpr(
            "ride_id_nk",
            "vehicle_id_nk",
            "ride_duration_sec",
            "stack(2, 'origin', start_ts, 'destination', end_ts) AS (side, span_end)",
        )
        .withColumn("span_start", col("span_end") - seconds(MAX_FIX_AGE_SECONDS))
    )
    latest_fix = F.min(
        struct(descending_time_key("at"), "event_id", *map_cell(MAP_CELLS_PER_DEGREE))
    ).alias("fix")
    positions = _to_time_points(events.filter(is_valid_position()))
    sides = ("origin", "destination")
    return (
        join_span_summaries(
            endpoint_spans,
            positions,
            "vehicle_id_nk",
            [latest_fix],
            MAX_FIX_AGE_SECONDS,
        )
        .filter("fix IS NOT NULL")
        .groupBy("ride_id_nk", "ride_duration_sec")
        .agg(
            *(
                F.min(when(col("side") == side, col("fix"))).alias(side)
                for side in sides
            )
        )
        .dropna(subset=list(sides))
        .groupBy(
            *(
                expr(f"{side}.{c} AS {side}_{c}")
                for side in sides
                for c in ("lat_cell", "lon_cell")
            )
        )
        .agg(
            count("*").alias("rides"),
            avg("ride_duration_sec").alias("avg_duration_sec"),
        )
    )
