"""End-to-end warehouse cycle: load and validate all three fact tables, then publish the marts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from farelane.functions.columns import zero_if_null
from farelane.functions.numbers import sum_money
from farelane.functions.uuids import pack_id
from farelane.operators.joins import union_all
from farelane.plans.facts.payments import is_successful
from farelane.plans.loads.backfill import backfill
from farelane.plans.loads.incremental import merge_incremental_batch
from farelane.plans.loads.movement import load_events
from farelane.plans.marts.publishing import publish_marts
from farelane.plans.staging.load import ingest_messages
from farelane.plans.star import Star, StoredStarSchema
from farelane.plans.warehouse import FACTS, Warehouse
from farelane.sources.raw import MESSAGES, RawData
from farelane.sources.scratch import scratch_scope


def run_cycle(
    raw: RawData,
    warehouse: Warehouse,
    marts_path: str,
    run_ts: datetime | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Load the raw tables into the warehouse, publish the marts and return their control totals.

    If any fact table is missing, the full history is backfilled. Otherwise, rows that arrived after
    ``since`` (default: all rows) are merged. Stored windows are relinked to the updated dimensions, and
    messages are deduplicated against stored events. No marts are published if key validation fails.
    """
    delivery = raw.arrived_after(since) if since else raw
    with scratch_scope(warehouse.spark):
        if all(warehouse.table(fact).exists() for fact in FACTS):
            merge_incremental_batch(delivery, warehouse, run_ts)
            load_events(warehouse, Star(delivery).stg_positions, run_ts)
        else:
            delivery = raw
            backfill(raw, warehouse, run_ts)
        if not delivery[MESSAGES].isEmpty():
            load_events(
                warehouse, ingest_messages(delivery[MESSAGES], warehouse), run_ts
            )
    warehouse.validate()
    return publish_marts(warehouse, marts_path)


def route_version_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate all three fact tables by route version, using the route surrogate key."""
    star = StoredStarSchema(warehouse)
    ride_key = pack_id("ride_id_nk").alias("ride")
    payment_totals = (
        star.fact_payment.filter(is_successful())
        .groupBy(ride_key)
        .agg(F.sum("amount").alias("collected"))
    )
    # The join key is unique on both sides, so there is no skew to handle and the totals need no extra shuffle.
    rides = star.fact_ride.select("*", ride_key).join(payment_totals, "ride", "left")
    facts = union_all(
        rides.select("route_sk", "vehicle_sk", "ride", "fare_amount", "collected"),
        star.fact_movement.select("route_sk", "vehicle_sk", "events_count"),
    )
    totals = facts.groupBy("route_sk").agg(
        count("ride").alias("rides"),
        sum_money("fare_amount").alias("fares_total"),
        sum_money("collected").alias("collected_total"),
        count("events_count").alias("window_count"),
        F.sum("events_count").alias("events_count"),
        count_distinct("vehicle_sk").alias("vehicles"),
    )
    counts = {
        name: zero_if_null(name)
        for name in ("rides", "window_count", "events_count", "vehicles")
    }
    versions = star.dim_route.select("route_sk", "route_id_nk", "valid_from")
    return (
        versions.join(totals, "route_sk", "left").withColumns(counts).drop("route_sk")
    )
