"""Entry points that run the load jobs on a folder of raw tables and return the results.

Jobs write to ``target``, which defaults to a new warehouse in scratch space. Jobs with a ``cutoff`` replay
the source history as two deliveries: rows that arrived up to the cutoff, and rows that arrived after it.
"""

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when

from farelane.functions.timestamps import instant, run_instant
from farelane.plans.defaults import CUTOFF
from farelane.plans.facts.movement import NATURAL_COLUMNS
from farelane.plans.facts.quarantine import with_load_timestamp
from farelane.plans.facts.rides import link_rides
from farelane.plans.facts.transactions import RIDE_FACT
from farelane.plans.loads.backfill import backfill
from farelane.plans.loads.batch import (
    daily_fact_summary,
    load_dimensions,
    load_warehouse,
)
from farelane.plans.loads.cycle import route_version_totals, run_cycle
from farelane.plans.loads.incremental import (
    backfill_late_snapshot,
    update_dimensions,
    update_users,
    upsert_payments,
    upsert_rides,
)
from farelane.plans.loads.movement import (
    load_events,
    load_fleet_dimensions,
    load_movement,
)
from farelane.plans.star import Star
from farelane.plans.warehouse import FACT_PAYMENT, FACT_RIDE, Warehouse
from farelane.sources.lake import LakeTable
from farelane.sources.raw import MESSAGES, PAYMENTS, RIDES, ROUTES, RawData
from farelane.sources.scratch import materialize, scratch_folder
from farelane.sources.topic import MessageFolder


def warehouse_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the batch load as of the latest route snapshot and return the table counts."""
    raw = RawData.from_folder(spark, source)
    return load_warehouse(raw, Warehouse(spark, target), raw.last_arrival(ROUTES))


def warehouse_reload(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Run the batch load as of ``cutoff``, rerun it on all data, and return the table counts for each run."""
    raw = RawData.from_folder(spark, source)
    warehouse = Warehouse(spark, target)
    first_counts = load_warehouse(raw.arrived_until(cutoff), warehouse, cutoff)
    second_counts = load_warehouse(raw, warehouse, raw.last_arrival(ROUTES))
    return first_counts.selectExpr("1 AS run_no", "*").union(
        second_counts.selectExpr("2 AS run_no", "*")
    )


def warehouse_restart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Simulate a failure after the dimension load, rerun the job, and return the daily fact summary."""
    raw = RawData.from_folder(spark, source)
    warehouse = Warehouse(spark, target)
    load_warehouse(raw.arrived_until(cutoff), warehouse, cutoff)
    run_ts = run_instant(raw.last_arrival(ROUTES))
    load_dimensions(raw, warehouse, run_ts)

    reopened = Warehouse(spark, warehouse.location)
    load_warehouse(raw, reopened, run_ts)
    reopened.validate()
    return daily_fact_summary(reopened)


def warehouse_full_cycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Run one cycle as of ``cutoff`` and another on later rows and all messages; return fact totals after each."""
    raw = RawData.from_folder(spark, source)
    warehouse = Warehouse(spark, target)
    marts_path = f"{warehouse.location}/marts"
    run_cycle(
        raw.arrived_until(cutoff).replacing(MESSAGES, raw[MESSAGES].filter("false")),
        warehouse,
        marts_path,
        cutoff,
    )
    first_totals = route_version_totals(warehouse).selectExpr("1 AS cycle_no", "*")
    run_cycle(
        raw.arrived_after(cutoff).replacing(MESSAGES, raw[MESSAGES]),
        warehouse,
        marts_path,
    )
    return first_totals.union(
        route_version_totals(warehouse).selectExpr("2 AS cycle_no", "*")
    )


def fact_ride_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Backfill the ride fact as of ``cutoff``, upsert all later rows, and return the changed rides."""
    raw = RawData.from_folder(spark, source)
    warehouse = Warehouse(spark, target)
    backfill(raw.arrived_until(cutoff), warehouse, cutoff, [FACT_RIDE])
    delivery = raw.arrived_after(cutoff)
    update_dimensions(delivery, warehouse)
    dimension_keys = ("user_id_nk", "route_id_nk", "route_valid_from", "vehicle_id_nk")
    return upsert_rides(warehouse, delivery[RIDES]).report(
        [*dimension_keys, "start_ts", "end_ts", "fare_amount"]
    )


def fact_payment_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Backfill the payment fact as of ``cutoff``, upsert all later rows, and return the changed payments."""
    raw = RawData.from_folder(spark, source)
    warehouse = Warehouse(spark, target)
    backfill(raw.arrived_until(cutoff), warehouse, cutoff, [FACT_PAYMENT])
    delivery = raw.arrived_after(cutoff)
    update_users(delivery, warehouse)
    changes = upsert_payments(warehouse, delivery[PAYMENTS])
    return changes.report(
        ["user_id_nk", "ride_id_nk", "created_ts", "amount", "payment_method", "status"]
    )


def scd2_late_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    snapshot_ts: datetime = CUTOFF,
) -> DataFrame:
    """Load without one route snapshot, backfill it as a late arrival, and return the affected rides."""
    raw = RawData.from_folder(spark, source)
    warehouse = Warehouse(spark, target)
    on_time_data = raw.replacing(
        ROUTES, raw[ROUTES].filter(col("snapshot_ts") != instant(snapshot_ts))
    )
    backfill(on_time_data, warehouse, tables=[FACT_RIDE])
    return backfill_late_snapshot(warehouse, Star(raw).stg_routes, snapshot_ts)


def movement_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the movement load on the source folder's JSON messages and return the fact table."""
    warehouse = Warehouse(spark, target)
    load_fleet_dimensions(RawData.from_folder(spark, source), warehouse)
    load_movement(MessageFolder(MESSAGES.path_in(source)), warehouse)
    return warehouse.fact_vehicle_movement.read().select(*NATURAL_COLUMNS)


def movement_late_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the position archive, merge the messages, and return each window with its merge action."""
    raw = RawData.from_folder(spark, source)
    warehouse = Warehouse(spark, target)
    load_fleet_dimensions(raw, warehouse)
    load_events(warehouse, Star(raw).stg_positions)
    archived_counts = warehouse.fact_vehicle_movement.read().selectExpr(
        "id", "events_count AS archived_events"
    )
    load_movement(MessageFolder(MESSAGES.path_in(source)), warehouse)
    action = (
        when(isnull("archived_events"), "inserted")
        .when(col("archived_events") == col("events_count"), "kept")
        .otherwise("updated")
    )
    merged = warehouse.fact_vehicle_movement.read().join(archived_counts, "id", "left")
    return merged.select(*NATURAL_COLUMNS, action.alias("merge_action"))


def lake_rides_partitioned(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Land the raw rides in a lake table partitioned by ride date and return per-partition statistics."""
    raw = RawData.from_folder(spark, source)
    lake = LakeTable(
        spark, target or scratch_folder(spark, "lake"), RIDES, "start_time", "ride_date"
    )
    first_delivery_id, second_delivery_id = (
        f"{prefix}-{cutoff:%Y%m%dT%H%M%S}" for prefix in ("until", "after")
    )
    lake.land(raw.arrived_until(cutoff)[RIDES], first_delivery_id)
    lake.land(raw.arrived_after(cutoff)[RIDES], second_delivery_id)
    return (
        lake.read()
        .groupBy("ride_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ride_id").alias("ride_ids"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            count_if(col("delivery") == second_delivery_id).alias(
                "second_delivery_rows"
            ),
        )
    )
