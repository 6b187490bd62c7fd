"""Queries that train models on a warehouse or a directory of raw tables and persist them in ``target``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelane.plans.defaults import MOVEMENT_SCORED_FROM, RIDES_SCORED_FROM
from farelane.plans.learning.movement import flag_anomalies, predict_loads
from farelane.plans.learning.payments import score_failure_risk
from farelane.plans.learning.rides import forecast_ridership, predict_durations
from farelane.plans.learning.segments import segment_riders
from farelane.plans.star import open_star_schema
from farelane.plans.warehouse import Warehouse


def learn_ride_duration(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    scored_from: date = RIDES_SCORED_FROM,
) -> DataFrame:
    """Predict the duration of each ride on or after ``scored_from``, using its route and start time."""
    return predict_durations(
        Warehouse(spark, target), open_star_schema(spark, source).rides, scored_from
    )


def learn_ridership_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: date = RIDES_SCORED_FROM,
) -> DataFrame:
    """Forecast daily rides per route for the week starting on ``first_day``, using earlier history."""
    return forecast_ridership(
        Warehouse(spark, target), open_star_schema(spark, source).rides, first_day
    )


def learn_payment_failure(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    scored_from: date = RIDES_SCORED_FROM,
) -> DataFrame:
    """Score the failure risk of payments on or after ``scored_from``, using method, hour and user history."""
    payments_df = open_star_schema(spark, source).fact_payment
    return score_failure_risk(Warehouse(spark, target), payments_df, scored_from)


def learn_vehicle_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    scored_from: date = MOVEMENT_SCORED_FROM,
) -> DataFrame:
    """Predict passengers per window on or after ``scored_from``, using vehicle capacity, route and time."""
    star = open_star_schema(spark, source)
    return predict_loads(
        Warehouse(spark, target), star.fact_movement, star.dim_vehicle, scored_from
    )


def learn_telemetry_anomalies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compare every movement window with its route's expected speed and load, and flag anomalies."""
    star = open_star_schema(spark, source)
    return flag_anomalies(
        Warehouse(spark, target), star.fact_movement, star.dim_vehicle, star.dim_route
    )


def learn_rider_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster regular riders into four segments by their shares of rush-hour, night and weekend rides."""
    return segment_riders(
        Warehouse(spark, target), open_star_schema(spark, source).rides
    )
