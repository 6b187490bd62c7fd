"""Telemetry analytics on a stored warehouse or a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from farelane.plans.star import open_star_schema
from farelane.plans.telemetry import fleet, places, rides, shapes


def ride_telemetry(spark: SparkSession, source: str) -> DataFrame:
    """Return the vehicle's mean speed and peak passenger count during each completed ride."""
    star = open_star_schema(spark, source)
    return rides.readings_during_rides(star.fact_ride, star.stg_positions)


def ride_origin_destination(spark: SparkSession, source: str) -> DataFrame:
    """Return origin-destination ride flows between map cells, inferred from vehicle positions."""
    star = open_star_schema(spark, source)
    return rides.origin_destination_flows(star.fact_ride, star.stg_positions)


def vehicle_daily_distance(spark: SparkSession, source: str) -> DataFrame:
    """Return daily distance per vehicle, with counts of signal gaps and GPS jumps."""
    return fleet.daily_distance(open_star_schema(spark, source).stg_positions)


def vehicle_bunching(spark: SparkSession, source: str) -> DataFrame:
    """Measure how often vehicles on the same route run close together."""
    return fleet.detect_bunching(open_star_schema(spark, source).stg_positions)


def approx_speed_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p15, median and p85 (free-flow) running speeds per route number and hour."""
    return fleet.speed_quantiles(open_star_schema(spark, source).stg_positions)


def congestion_grid(spark: SparkSession, source: str) -> DataFrame:
    """Return congestion metrics per map cell and hour of the day."""
    return places.congestion(open_star_schema(spark, source).stg_positions)


def stop_discovery(spark: SparkSession, source: str) -> DataFrame:
    """Detect stops and other dwell locations from repeated zero-speed events."""
    return places.discover_stops(open_star_schema(spark, source).stg_positions)


def route_shape_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer each route's shape from vehicle positions, as a numbered sequence of polyline points."""
    star = open_star_schema(spark, source)
    return shapes.infer_route_shapes(star.stg_positions, star.dim_route)
