"""Queries that run a stream over all available files in a raw table directory and return its stored output.

Output is written to ``target``, which defaults to a new warehouse in scratch space. Rerunning with the
same target processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.joins import union_all
from farelane.plans.facts.movement import NATURAL_COLUMNS
from farelane.plans.loads.movement import load_fleet_dimensions
from farelane.plans.staging.cleaning import EVENT_ATTRIBUTES
from farelane.plans.star import Star
from farelane.plans.warehouse import Warehouse
from farelane.sources.raw import RawData
from farelane.streaming import (
    closed_windows,
    corrected_windows,
    fleet,
    ingest,
    payments,
)
from farelane.streaming.jobs import StreamSources, run


def _create_warehouse_with_vehicles(
    spark: SparkSession, source: str, target: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, target)
    warehouse.dim_vehicle.replace(Star.from_folder(spark, source).dim_vehicle)
    return warehouse


def stream_position_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Decode messages into the staging or dead-letter table and return each message's outcome."""
    warehouse = Warehouse(spark, target)
    run("ingest", StreamSources(source), warehouse)
    accepted_df = warehouse.batches(ingest.INGESTED_EVENTS).read()
    return union_all(
        accepted_df.selectExpr(
            "message_id", "'accepted' AS outcome", "event_id", *EVENT_ATTRIBUTES
        ),
        warehouse.batches(ingest.DEAD_LETTERS).read().select("message_id", "outcome"),
    )


def stream_dedup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return deduplicated position events, dropping redeliveries as they arrive."""
    warehouse = Warehouse(spark, target)
    run("dedup", StreamSources(source), warehouse)
    return (
        warehouse.batches(ingest.DISTINCT_EVENTS)
        .read()
        .drop("received_at", "service_date")
    )


def stream_movement_5min(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the five-minute movement windows closed by a ten-minute watermark."""
    warehouse = Warehouse(spark, target)
    run("closed-windows", StreamSources(source), warehouse)
    return closed_windows.read_closed_windows(warehouse).drop("service_date")


def stream_movement_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load and return the movement fact from the message stream, including late events."""
    warehouse = Warehouse(spark, target)
    load_fleet_dimensions(RawData.from_folder(spark, source), warehouse)
    run("movement", StreamSources(source), warehouse)
    return warehouse.fact_vehicle_movement.read().select(*NATURAL_COLUMNS)


def stream_route_speed_sliding(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the speed per route number in fifteen-minute windows that slide every five minutes."""
    warehouse = Warehouse(spark, target)
    run("route-speeds", StreamSources(source), warehouse)
    return warehouse.table(corrected_windows.ROUTE_SPEEDS).read().drop("service_date")


def stream_vehicle_latest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the fleet board: each vehicle's last known position, license plate and capacity."""
    warehouse = _create_warehouse_with_vehicles(spark, source, target)
    run("fleet-board", StreamSources(source), warehouse)
    return warehouse.table(fleet.FLEET_BOARD).read()


def stream_vehicle_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the sessions during which each vehicle was in service and reporting."""
    warehouse = Warehouse(spark, target)
    run("sessions", StreamSources(source), warehouse)
    return fleet.read_sessions(warehouse)


def stream_overload_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return one alert per vehicle and five-minute window in which the passenger count exceeded capacity."""
    warehouse = _create_warehouse_with_vehicles(spark, source, target)
    run("overloads", StreamSources(source), warehouse)
    return warehouse.table(fleet.OVERLOAD_ALERTS).read().drop("service_date")


def stream_payment_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert payment exports into the payment fact and return the latest state of each payment."""
    warehouse = Warehouse(spark, target)
    warehouse.dim_user.replace(Star.from_folder(spark, source).dim_user)
    run("payments", StreamSources(source), warehouse)
    return warehouse.fact_payment.read().drop(
        "user_sk", "time_sk", "as_staged", "load_dt", "payment_date"
    )


def stream_ride_payment_match(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each completed ride with its first successful payment within one hour, or flagged as overdue."""
    warehouse = Warehouse(spark, target)
    run("ride-matching", StreamSources(source), warehouse)
    return warehouse.table(payments.RIDE_MATCHES).read().drop("day")
