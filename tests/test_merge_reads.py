"""Tests that merges and marts reuse intermediate results instead of rescanning large inputs."""

from datetime import timedelta
from threading import Event

from farelane.plans.facts import movement
from farelane.plans.loads import batch
from farelane.plans.loads.backfill import backfill
from farelane.plans.loads.incremental import upsert_payments
from farelane.plans.loads.movement import load_events, load_fleet_dimensions
from farelane.plans.marts.publishing import publish_marts
from farelane.plans.star import Star
from farelane.sources.raw import PAYMENTS
from tests.helpers import at, create_raw_data, create_raw_df, rows_of, count_rows_read

ROW_COUNT = 2_000
DAY = at("2025-01-06")
# One synthetic record serves as a user, vehicle and route; each raw table selects the columns in its schema.
ENTITY = dict(
    user_id=1,
    vehicle_id=1,
    route_id=1,
    route_number="7",
    landed_at=DAY,
    snapshot_ts=DAY,
    received_at=DAY,
)
DIMENSIONS = dict(raw_users=[ENTITY], raw_vehicles=[ENTITY], route_snapshots=[ENTITY])


def test_event_load_scans_input_once_and_rewrites_only_changed_partitions(
    spark, warehouse
):
    def load(*events: dict) -> int:
        raw = create_raw_data(
            spark,
            vehicle_positions=[
                ENTITY | dict(event_time=DAY) | event for event in events
            ],
        )
        return count_rows_read(
            spark, lambda: load_events(warehouse, Star(raw).stg_positions)
        )

    fact = warehouse.fact_vehicle_movement
    quarantine = warehouse.movement_quarantine
    load_fleet_dimensions(create_raw_data(spark, **DIMENSIONS), warehouse)
    rows_read = load(*(dict(event_id=str(i)) for i in range(ROW_COUNT)))
    published_paths = fact.folders()
    null_route_event = dict(
        event_id="a", route_number=None, event_time=DAY + timedelta(days=1)
    )
    load(
        null_route_event,
        null_route_event,
        dict(event_id="b", vehicle_id=2),
        dict(event_id="0"),
        dict(event_id=None),
    )
    assert fact.folders() == published_paths

    load_fleet_dimensions(
        create_raw_data(spark, raw_vehicles=[ENTITY | dict(vehicle_id=2)]), warehouse
    )
    load(null_route_event | dict(event_id="c"))
    assert rows_of(fact.read(), "vehicle_id_nk", "events_count") == [
        (1, ROW_COUNT),
        (2, 1),
    ]
    assert rows_of(quarantine.read(), "route_number", "events_count") == [(None, 2)]
    assert rows_read // ROW_COUNT == 1


def test_upsert_fetches_existing_rows_in_one_scan(spark, warehouse):
    def upsert(*ids: str | None) -> int:
        batch_df = create_raw_df(
            spark,
            PAYMENTS,
            [ENTITY | dict(payment_id=key, created_at=DAY) for key in ids],
        )
        return count_rows_read(spark, lambda: upsert_payments(warehouse, batch_df))

    warehouse.dim_user.replace(Star(create_raw_data(spark, **DIMENSIONS)).dim_user)
    upsert(*map(str, range(ROW_COUNT)))
    published_paths = warehouse.fact_payment.folders()
    # The other two scans build and search the ID index.
    assert upsert("1", "1", None) // ROW_COUNT == 3
    assert warehouse.fact_payment.folders() == published_paths


def test_ride_marts_share_one_scan_for_control_totals(spark, warehouse, tmp_path):
    rides = [
        ENTITY | dict(ride_id=str(i), start_time=DAY, end_time=DAY)
        for i in range(ROW_COUNT)
    ]
    backfill(create_raw_data(spark, raw_rides=rides, **DIMENSIONS), warehouse)
    assert (
        count_rows_read(
            spark, lambda: publish_marts(warehouse, str(tmp_path / "marts"))
        )
        // ROW_COUNT
        == 3 + 1
    )


def test_backfill_appends_ride_timestamps_before_window_timestamps(
    spark, warehouse, monkeypatch
):
    call_order = []
    window_append_started = Event()
    original_append = batch.append_instants

    def delayed_ride_append_spy(*args) -> None:
        window_append_started.wait(5)
        original_append(*args)
        call_order.append("rides")

    def window_append_spy(*args) -> None:
        call_order.append("windows")
        window_append_started.set()
        original_append(*args)

    monkeypatch.setattr(batch, "append_instants", delayed_ride_append_spy)
    monkeypatch.setattr(movement, "append_instants", window_append_spy)
    backfill(create_raw_data(spark, **DIMENSIONS), warehouse)
    assert call_order == ["rides", "windows"]
