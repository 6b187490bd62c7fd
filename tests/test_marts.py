"""Tests for publishing and refreshing marts, and for running reports on a stored warehouse."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from farelane.operators.constraints import IntegrityError
from farelane.plans.catalog import named_queries
from farelane.plans.loads.backfill import backfill
from farelane.plans.loads.incremental import upsert_rides
from farelane.plans.marts import publishing
from farelane.plans.warehouse import FACT_RIDE, Warehouse
from farelane.sources.raw import RIDES, RawData
from tests.helpers import (
    assert_matches_definition,
    at,
    get_executed_plan,
    create_raw_data,
    create_raw_df,
    rows_of,
)


@pytest.fixture(scope="module")
def loaded(spark, awkward_source, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    backfill(RawData.from_folder(spark, awkward_source), warehouse)
    return warehouse


def test_published_marts_match_reference_definitions(
    spark, loaded, awkward_source, tmp_path
):
    publishing.publish_marts(loaded, str(tmp_path))
    published_marts = publishing.read_published_marts(spark, str(tmp_path))
    assert len(published_marts) == 6
    for name, df in published_marts.items():
        assert_matches_definition(df, name, awkward_source)


def test_mart_with_missing_rows_is_not_published(spark, loaded, tmp_path):
    valid_mart = publishing.MARTS[0]
    incomplete_mart = replace(
        valid_mart,
        build=lambda fact_df: valid_mart.build(fact_df.filter("is_completed")),
    )
    with pytest.raises(IntegrityError, match="mart_revenue_route_day counts"):
        publishing.publish_mart(
            incomplete_mart, {FACT_RIDE: loaded.fact_ride.read()}, str(tmp_path)
        )
    assert publishing.read_published_marts(spark, str(tmp_path)) == {}


@pytest.mark.parametrize(
    "name",
    [
        "route_day_scorecard",
        "mart_city",
        "mart_vehicle_load",
        "fare_tariff_audit",
        "ride_telemetry",
    ],
)
def test_reports_on_stored_warehouse_match_reference_definitions(
    spark, loaded, awkward_source, name
):
    assert_matches_definition(
        named_queries()[name](spark, loaded.location), name, awkward_source
    )


def test_report_raises_if_table_was_never_loaded(spark, loaded, warehouse, tmp_path):
    warehouse.dim_route.replace(loaded.dim_route.read())
    with pytest.raises(LookupError, match="stg_position_events has not been loaded"):
        named_queries()["congestion_grid"](spark, warehouse.location)
    with pytest.raises(LookupError):
        publishing.publish_marts(warehouse, str(tmp_path))


def test_daily_revenue_on_warehouse_uses_one_column_pruned_scan_without_joins(
    spark, loaded
):
    plan = get_executed_plan(
        named_queries()["mart_revenue_route_day"](spark, loaded.location)
    )
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert "ReadSchema: struct<route_id_nk:bigint,fare_amount:decimal(10,2)>" in plan


def test_refresh_rewrites_only_partitions_with_changed_rides(spark, warehouse):
    def create_ride(ride_id: str, day: int, landing_day: int) -> dict:
        timestamps = dict(
            start_time=at(f"2025-01-0{day} 10:00"),
            landed_at=at(f"2025-01-0{landing_day}"),
        )
        return dict(
            ride_id=ride_id, user_id=1, route_id=1, fare_amount=45.0, **timestamps
        )

    def refresh():
        restated_rows = rows_of(
            publishing.refresh_daily_revenue(warehouse, warehouse.location)
        )
        return restated_rows, set(warehouse.table(publishing.DAILY_REVENUE).folders())

    raw = create_raw_data(
        spark,
        raw_users=[dict(user_id=1, landed_at=at("2025-01-01"))],
        route_snapshots=[dict(route_id=1, snapshot_ts=at("2025-01-01"))],
        raw_rides=[
            create_ride("stays", day=1, landing_day=4),
            create_ride("moves", day=2, landing_day=4),
        ],
    )
    backfill(raw, warehouse, tables=[FACT_RIDE])
    _, paths_before = refresh()
    upsert_rides(
        warehouse,
        create_raw_df(spark, RIDES, [create_ride("moves", day=3, landing_day=5)]),
    )
    restated_rows, paths_after = refresh()

    assert restated_rows == [
        (1, date(2025, 1, 2), 1, Decimal(45), 0, None),
        (1, date(2025, 1, 3), 0, None, 1, Decimal(45)),
    ]
    assert [path[-10:] for path in paths_before & paths_after] == ["2025-01-01"]
    assert refresh() == ([], paths_after)
