"""Test incremental updates to the stored dimension tables."""

import threading
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from farelane.functions.timestamps import instant
from farelane.plans.dimensions import routes
from farelane.plans.dimensions.entities import upsert_dimension
from farelane.plans.dimensions.exported_keys import flag_collisions
from farelane.plans.dimensions.instants import append_instants
from farelane.plans.dimensions.routes import (
    MIN_VALID_FROM,
    MAX_VALID_TO,
    SnapshotMergeResult,
    apply_snapshot,
)
from farelane.plans.quality.history import audit_versions
from farelane.plans.star import Star
from farelane.plans.warehouse import Warehouse
from farelane.session import run_concurrently
from tests.awkward_data import SNAPSHOT_TIMES
from tests.helpers import (
    assert_matches_definition,
    at,
    inject_concurrent_job,
    failing_to_publish,
    create_df,
    create_raw_data,
    rows_of,
)

JANUARY = at("2025-01-01")
FEBRUARY = at("2025-02-01")
MARCH = at("2025-03-01")


def stage_route_snapshot(spark, fares: dict):
    rows = [
        dict(route_id=route_id, base_fare=fare, snapshot_ts=JANUARY)
        for route_id, fare in fares.items()
    ]
    return Star(create_raw_data(spark, route_snapshots=rows)).stg_routes


def history(warehouse):
    return rows_of(
        warehouse.dim_route.read(), "route_id_nk", "valid_from", "valid_to", "base_fare"
    )


def test_fare_change_expires_current_version_and_inserts_new_version(spark, warehouse):
    assert apply_snapshot(
        warehouse, stage_route_snapshot(spark, {1: 45, 2: 50, 3: 55}), JANUARY
    ) == SnapshotMergeResult(3, 0)
    initial_history = history(warehouse)
    changed_df = stage_route_snapshot(spark, {1: 47, 2: None, 4: None})
    with failing_to_publish("dim_route"):
        apply_snapshot(warehouse, changed_df, FEBRUARY)
    assert history(warehouse) == initial_history

    assert apply_snapshot(warehouse, changed_df, FEBRUARY) == SnapshotMergeResult(
        new_routes=1, changed_routes=1
    )
    assert history(warehouse) == [
        (1, MIN_VALID_FROM, FEBRUARY, Decimal(45)),
        (1, FEBRUARY, MAX_VALID_TO, Decimal(47)),
        (2, MIN_VALID_FROM, MAX_VALID_TO, Decimal(50)),
        (3, MIN_VALID_FROM, MAX_VALID_TO, Decimal(55)),
        (4, MIN_VALID_FROM, MAX_VALID_TO, Decimal(0)),
    ]

    folders_after_merge = warehouse.dim_route.folders()
    for replay_ts in (FEBRUARY, MARCH):
        assert apply_snapshot(warehouse, changed_df, replay_ts) == SnapshotMergeResult(
            0, 0
        )
    with pytest.raises(ValueError, match="earlier than a current route version"):
        apply_snapshot(warehouse, stage_route_snapshot(spark, {1: 1}), JANUARY)
    assert warehouse.dim_route.folders() == folders_after_merge


def test_existing_route_versions_keep_surrogate_keys(spark, warehouse):
    existing_df = routes.build_route_dimension(
        stage_route_snapshot(spark, {1: 45})
    ).withColumn("route_sk", lit(100))
    warehouse.dim_route.replace(existing_df)
    apply_snapshot(warehouse, stage_route_snapshot(spark, {1: 47}), FEBRUARY)
    assert rows_of(
        warehouse.dim_route.read().filter("route_sk = 100"), "is_current"
    ) == [(False,)]


def test_incremental_snapshots_match_full_rebuild(spark, warehouse, awkward_source):
    staged_df = Star.from_folder(spark, awkward_source).stg_routes
    for snapshot_ts in SNAPSHOT_TIMES:
        apply_snapshot(
            warehouse,
            staged_df.filter(col("snapshot_ts") == instant(snapshot_ts)),
            snapshot_ts,
        )
    assert_matches_definition(warehouse.dim_route.read(), "dim_route", awkward_source)
    assert audit_versions(warehouse.dim_route.read()).filter("NOT is_sound").isEmpty()


def test_version_audit_reports_each_violation_type(spark):
    versions = [
        *((1, MIN_VALID_FROM, JANUARY, False), (1, JANUARY, MAX_VALID_TO, True)),
        *((2, MIN_VALID_FROM, JANUARY, False), (2, FEBRUARY, MAX_VALID_TO, True)),
        *(
            (3, MIN_VALID_FROM, MARCH, False),
            (3, JANUARY, MAX_VALID_TO, True),
            (3, JANUARY, MAX_VALID_TO, True),
        ),
        *((4, MARCH, JANUARY, False), (4, MIN_VALID_FROM, MAX_VALID_TO, True)),
    ]
    schema = "route_id_nk int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    audit_df = audit_versions(create_df(spark, schema, versions))
    assert rows_of(
        audit_df,
        "route_id_nk",
        "current_rows",
        "inverted_rows",
        "overlapping_pairs",
        "gaps",
    ) == [
        (1, 1, 0, 0, 0),
        (2, 1, 0, 0, 1),
        (3, 2, 0, 3, 0),
        (4, 1, 1, 0, 0),
    ]
    assert rows_of(audit_df.filter("is_sound"), "route_id_nk") == [(1,)]


def test_upsert_overwrites_attributes_preserves_keys_and_is_idempotent(
    spark, warehouse
):
    def build_users(cities: dict):
        rows = [
            dict(user_id=user_id, city=city, landed_at=JANUARY)
            for user_id, city in cities.items()
        ]
        return Star(create_raw_data(spark, raw_users=rows)).dim_user

    table = warehouse.dim_user
    table.replace(
        build_users({1: "Orel", 2: "Tula"}).withColumn("user_sk", col("user_id_nk"))
    )
    upsert_dimension(table, build_users({1: None, 3: "Omsk"}))
    folders_after_upsert = table.folders()
    upsert_dimension(table, build_users({1: None, 3: "Omsk"}))
    assert table.folders() == folders_after_upsert
    result_df = table.read().selectExpr("user_id_nk", "city", "user_sk = user_id_nk")
    assert rows_of(result_df) == [
        (1, None, True),
        (2, "Tula", True),
        (3, "Omsk", False),
    ]


def test_time_dimension_appends_only_new_seconds(spark, warehouse):
    def append(*timestamps):
        append_instants(
            warehouse.dim_datetime,
            create_df(spark, "ts timestamp_ntz", [(ts,) for ts in timestamps]),
        )
        return warehouse.dim_datetime.folders()

    initial_folders = append(at("2024-02-29 23:59:59.1"), None)
    assert append(at("2024-02-29 23:59:59.9")) == initial_folders
    assert append(at("2024-02-29 23:59:59"), at("2024-03-03"))[:1] == initial_folders
    calendar_rows = rows_of(
        warehouse.dim_datetime.read(), "month", "day_of_week", "is_weekend"
    )
    assert calendar_rows == [(2, 5, False), (3, 1, True)]


def test_concurrent_jobs_do_not_append_duplicate_timestamps(spark, warehouse):
    def append(table, *timestamps):
        append_instants(
            table, create_df(spark, "ts timestamp_ntz", [(ts,) for ts in timestamps])
        )

    other_job_table = Warehouse(spark, warehouse.location).dim_datetime
    inject_concurrent_job(
        warehouse.dim_datetime, lambda: append(other_job_table, JANUARY, FEBRUARY)
    )
    append(warehouse.dim_datetime, FEBRUARY, MARCH)
    assert rows_of(other_job_table.read(), "ts") == [(JANUARY,), (FEBRUARY,), (MARCH,)]


def test_threads_racing_to_commit_do_not_append_duplicate_timestamps(
    spark, warehouse, monkeypatch
):
    table = warehouse.dim_datetime
    barrier = threading.Barrier(2, timeout=120)
    original_draft = table.draft

    def draft_and_wait(df):
        draft = original_draft(df)
        if not table.exists():
            barrier.wait()
        return draft

    monkeypatch.setattr(table, "draft", draft_and_wait)
    run_concurrently(
        spark,
        *[
            lambda: append_instants(
                table, create_df(spark, "ts timestamp_ntz", [(JANUARY,)])
            )
        ]
        * 2
    )
    assert rows_of(table.read(), "ts") == [(JANUARY,)]


def test_key_collisions_are_flagged_per_dimension(spark):
    keys_df = create_df(
        spark,
        "dimension string, surrogate_key int",
        [("a", 1), ("a", 1), ("a", 2), ("b", 2)],
    )
    assert [
        has_collision for *_, has_collision in rows_of(flag_collisions(keys_df))
    ] == [True, True, False, False]
