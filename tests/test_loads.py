"""Tests that load jobs reach the same warehouse state after reruns, failures and out-of-order input."""

import pytest
from pyspark.sql.functions import col, lit

from farelane.functions.timestamps import instant
from farelane.operators.constraints import IntegrityError
from farelane.plans.loads.backfill import backfill
from farelane.plans.loads.batch import load_warehouse
from farelane.plans.loads.incremental import (
    backfill_late_snapshot,
    merge_incremental_batch,
    update_dimensions,
    upsert_rides,
)
from farelane.plans.loads.movement import (
    load_events,
    load_fleet_dimensions,
    load_movement,
)
from farelane.plans.loads.queries import fact_payment_upsert, scd2_late_snapshot
from farelane.plans.marts.queries import mart_revenue_refresh
from farelane.plans.star import Star
from farelane.plans.warehouse import FACT_RIDE, FACT_VEHICLE_MOVEMENT, Warehouse
from farelane.sources.raw import MESSAGES, RIDES, ROUTES, RawData
from farelane.sources.topic import MessageFolder
from tests.awkward_data import LANDING_TIMES, SNAPSHOT_TIMES
from tests.helpers import (
    assert_matches_definition,
    at,
    failing_to_publish,
    partitions_read,
    create_raw_df,
    rows_of,
)

RIDE_AND_PAYMENT_TABLES = ("fact_ride", "fact_payment", "fact_quarantine")
MOVEMENT_TABLES = ("fact_vehicle_movement", "movement_quarantine")


@pytest.fixture
def raw(spark, awkward_source) -> RawData:
    return RawData.from_folder(spark, awkward_source)


@pytest.fixture
def assert_holds(warehouse, awkward_source):
    """Return a function asserting that stored tables match their reference definitions, or a named variant."""

    def assert_tables_match(*tables: str, variant: str = "") -> None:
        for name in tables:
            definition_name = f"{name}__{variant}" if variant else name
            assert_matches_definition(
                getattr(warehouse, name).read(), definition_name, awkward_source
            )

    return assert_tables_match


def get_table_versions(warehouse: Warehouse) -> dict[str, list[str]]:
    return {table.spec.name: table.folders() for table in warehouse.tables()}


def test_batch_load_resumes_after_failure_between_fact_tables(
    raw, warehouse, assert_holds
):
    load_warehouse(raw.arrived_until(SNAPSHOT_TIMES[2]), warehouse, SNAPSHOT_TIMES[2])
    with failing_to_publish("fact_ride"):
        load_warehouse(raw, warehouse, SNAPSHOT_TIMES[-1])
    assert_holds("fact_ride", variant="first_run")
    prior_versions = get_table_versions(warehouse)

    load_warehouse(raw, Warehouse(raw.spark, warehouse.location), SNAPSHOT_TIMES[-1])
    assert_holds(
        "dim_user",
        "dim_vehicle",
        "dim_route",
        *RIDE_AND_PAYMENT_TABLES,
        variant="second_run",
    )
    assert all(
        get_table_versions(warehouse)[name] == prior_versions[name]
        for name in ("dim_route", "dim_datetime")
    )
    assert rows_of(warehouse.fact_ride.read().select("load_dt").distinct()) == [
        (SNAPSHOT_TIMES[-1],)
    ]


def test_fact_with_key_violations_is_not_published(raw, warehouse):
    backfill(raw, warehouse, tables=[FACT_RIDE])
    valid_df = warehouse.fact_ride.read()
    published_paths = warehouse.fact_ride.folders()
    invalid_df = valid_df.union(
        valid_df.limit(1).withColumns(
            {"user_sk": lit(None), "end_time_sk": lit(-12345)}
        )
    )
    with pytest.raises(
        IntegrityError, match="to dim_datetime: 1 .* not null: 1 .* primary key: 1 "
    ):
        warehouse.publish_checked(warehouse.fact_ride.draft(invalid_df))
    assert warehouse.fact_ride.folders() == published_paths


def test_incremental_merge_recovers_from_failure_and_matches_backfill(
    raw, warehouse, assert_holds
):
    merge_incremental_batch(raw.arrived_until(LANDING_TIMES[0]), warehouse)
    second_batch = raw.arrived_after(LANDING_TIMES[0])
    with failing_to_publish("fact_quarantine"):
        merge_incremental_batch(second_batch, warehouse)
    merge_incremental_batch(second_batch, warehouse)
    assert_holds("dim_user", "dim_vehicle", "dim_route", *RIDE_AND_PAYMENT_TABLES)
    warehouse.validate()

    prior_versions = get_table_versions(warehouse)
    merge_incremental_batch(second_batch, warehouse)
    assert get_table_versions(warehouse) == prior_versions


def test_stale_export_does_not_overwrite_newer_records(raw, warehouse, assert_holds):
    backfill(
        raw.replacing(RIDES, raw.arrived_after(LANDING_TIMES[0])[RIDES]),
        warehouse,
        tables=[FACT_RIDE],
    )
    upsert_rides(warehouse, raw.arrived_until(LANDING_TIMES[0])[RIDES])
    assert_holds("fact_ride")


def test_late_snapshot_rekeys_rides_and_windows_to_correct_scd2_versions(
    raw, warehouse, assert_holds
):
    on_time_df = raw[ROUTES].filter(col("snapshot_ts") != instant(SNAPSHOT_TIMES[2]))
    backfill(raw.replacing(ROUTES, on_time_df), warehouse)
    assert_holds(*MOVEMENT_TABLES, variant="without_cutoff_snapshot")
    backfill_late_snapshot(warehouse, Star(raw).stg_routes, SNAPSHOT_TIMES[2])
    assert_holds("dim_route", *RIDE_AND_PAYMENT_TABLES, *MOVEMENT_TABLES)
    warehouse.validate()


def test_messages_merge_into_backfilled_fact_exactly_once(
    raw, warehouse, awkward_source, assert_holds
):
    fact = warehouse.fact_vehicle_movement
    messages = MessageFolder(MESSAGES.path_in(awkward_source))
    backfill(raw, warehouse)
    backfilled_ids = set(rows_of(fact.read(), "id", *fact.spec.key))
    with failing_to_publish(warehouse.position_events.spec.name):
        load_movement(messages, warehouse)
    load_movement(messages, warehouse)
    assert_holds(*MOVEMENT_TABLES, variant="of_archive_and_messages")
    assert backfilled_ids < set(rows_of(fact.read(), "id", *fact.spec.key))
    warehouse.validate([FACT_VEHICLE_MOVEMENT])

    published_paths = fact.folders()
    load_movement(messages, warehouse)
    assert fact.folders() == published_paths


def test_stored_windows_are_updated_for_late_arriving_dimensions(
    raw, warehouse, assert_holds
):
    events_df = Star(raw).stg_positions
    load_fleet_dimensions(raw.arrived_until(LANDING_TIMES[0]), warehouse)
    load_events(warehouse, events_df)
    update_dimensions(raw.arrived_after(LANDING_TIMES[0]), warehouse)
    with failing_to_publish("movement_quarantine"):
        load_events(warehouse, events_df.limit(0))
    load_events(warehouse, events_df.limit(0))
    assert_holds(*MOVEMENT_TABLES)
    warehouse.validate([FACT_VEHICLE_MOVEMENT])


def test_merge_raises_if_fact_was_stored_without_events(raw, warehouse):
    backfill(raw, warehouse, tables=[FACT_VEHICLE_MOVEMENT])
    with pytest.raises(ValueError, match="without its events"):
        load_events(warehouse, Star(raw).stg_positions)


def test_single_fact_jobs_preserve_existing_warehouse_data(
    raw, warehouse, awkward_source, assert_holds
):
    backfill(raw, warehouse)
    for query in (fact_payment_upsert, scd2_late_snapshot, mart_revenue_refresh):
        query(raw.spark, awkward_source, warehouse.location)
        assert_holds("dim_route", "dim_vehicle", "fact_ride")
    warehouse.validate()


def test_upsert_reads_only_affected_partitions_when_dimensions_are_unchanged(
    raw, warehouse
):
    def upsert_ride(fare: float, landing_date: str) -> None:
        ride = dict(
            ride_id="new",
            user_id=1,
            route_id=1,
            start_time=at("2025-02-01"),
            fare_amount=fare,
        )
        upsert_rides(
            warehouse,
            create_raw_df(raw.spark, RIDES, [ride | dict(landed_at=at(landing_date))]),
        )

    backfill(raw, warehouse, tables=[FACT_RIDE])
    upsert_ride(45.0, "2025-02-02")
    with partitions_read("fact_ride") as partitions:
        upsert_ride(50.0, "2025-02-03")
    assert partitions == {"2025-02-01"}
    assert rows_of(warehouse.fact_ride.read(partitions), "fare_amount") == [(50,)]
