"""Fact queries over a directory of raw tables. Queries that take a ``target`` write their tables there."""

from pyspark.sql import DataFrame, SparkSession

from farelane.functions.timestamps import run_instant
from farelane.plans.facts.movement import (
    WINDOW_MINUTES,
    write_movement_draft,
    aggregate_movement_windows,
    get_quarantined_windows,
)
from farelane.plans.facts.quarantine import with_load_timestamp
from farelane.plans.facts.transactions import PAYMENT_FACT, RIDE_FACT, TransactionFact
from farelane.plans.star import Star
from farelane.plans.warehouse import Warehouse


def _write_and_read_fact(
    fact: TransactionFact, linked_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    run_ts = run_instant()
    fact.publish(warehouse, fact.draft(warehouse, linked_df, run_ts), run_ts)
    return (
        warehouse.table(fact.table)
        .read()
        .drop("as_staged", "load_dt", fact.table.partition_by)
    )


def fact_ride(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Load rides with their user, vehicle, time and route version keys; quarantine unresolved rides."""
    return _write_and_read_fact(
        RIDE_FACT,
        Star.from_folder(spark, source).linked_rides,
        Warehouse(spark, target),
    )


def fact_payment(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load payments with their user and time keys; quarantine payments from unknown users."""
    return _write_and_read_fact(
        PAYMENT_FACT,
        Star.from_folder(spark, source).linked_payments,
        Warehouse(spark, target),
    )


def fact_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return the rides and payments that have no match in a required dimension."""
    star = Star.from_folder(spark, source)
    quarantine_table = Warehouse(spark, target).fact_quarantine
    rides_df = RIDE_FACT.quarantined(star.linked_rides_without_vehicles)
    payments_df = PAYMENT_FACT.quarantined(star.linked_payments)
    quarantine_table.replace(
        with_load_timestamp(rides_df.unionByName(payments_df), run_instant())
    )
    return quarantine_table.read().drop("ride", "payment", "load_dt")


def movement_5min(
    spark: SparkSession, source: str, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Aggregate speed and passenger metrics by vehicle, route number and window of length ``minutes``."""
    return aggregate_movement_windows(
        Star.from_folder(spark, source).stg_positions, minutes
    )


def fact_vehicle_movement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the archive's windows with their vehicle and route version keys; quarantine unresolved windows."""
    warehouse = Warehouse(spark, target)
    write_movement_draft(
        warehouse, Star.from_folder(spark, source).linked_windows, run_instant()
    ).replace()
    return warehouse.fact_vehicle_movement.read().drop(
        "route_number", "load_dt", "service_date"
    )


def movement_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Return the archive's windows quarantined for an unknown vehicle or route, with the reason."""
    return get_quarantined_windows(Star.from_folder(spark, source).linked_windows).drop(
        "service_date"
    )
