"""Staging queries over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from farelane.plans.staging.load import STG_ROUTES, ingest_messages, load_staging
from farelane.plans.star import Star
from farelane.plans.warehouse import Warehouse
from farelane.sources.raw import MESSAGES, RawData


def stg_users(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest exported record for each user."""
    return Star.from_folder(spark, source).stg_users.drop("landed_at")


def stg_vehicles(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest exported record for each vehicle."""
    return Star.from_folder(spark, source).stg_vehicles.drop("landed_at")


def stg_routes(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per route and snapshot, with the fare rounded to two decimal places."""
    return Star.from_folder(spark, source).stg_routes.select(*STG_ROUTES.schema.names)


def stg_rides(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest complete record for each ride, with its duration and completion flag."""
    return Star.from_folder(spark, source).stg_rides.drop("landed_at")


def stg_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest complete record for each payment."""
    return Star.from_folder(spark, source).stg_payments.drop("landed_at")


def stg_vehicle_positions(spark: SparkSession, source: str) -> DataFrame:
    """Return the first received record for each archived position event, flattened and typed."""
    return Star.from_folder(spark, source).stg_positions


def stg_position_messages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse position events from the topic's JSON messages, writing rejects to the dead-letter table."""
    return ingest_messages(
        RawData.from_folder(spark, source)[MESSAGES], Warehouse(spark, target)
    )


def staging_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the six staging tables and return their row count reconciliation."""
    return load_staging(RawData.from_folder(spark, source), Warehouse(spark, target))
