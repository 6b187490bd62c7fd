"""Tests for physical plan properties that jobs rely on at scale."""

import re

import pytest

from farelane.plans.catalog import named_queries
from farelane.plans.star import Star
from farelane.sources.raw import RIDES, RawData
from tests.helpers import at, get_executed_plan, create_raw_data, session_settings

# Trigger AQE skew handling on test-sized data; by default it starts at a few hundred megabytes.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def create_skewed_rides(spark) -> RawData:
    timestamp_literal = "TIMESTAMP_NTZ '2025-01-06'"
    rides_df = spark.range(60_000).selectExpr(
        "md5(string(id)) AS ride_id",
        "if(id % 3 = 0, 0, id % 1000) AS user_id",
        "if(id % 3 = 1, 0, id % 1000) AS route_id",
        "id AS vehicle_id",
        "45D AS fare_amount",
        *(
            f"{timestamp_literal} AS {column}"
            for column in ("start_time", "end_time", "landed_at")
        ),
    )
    users = [dict(user_id=n, landed_at=at("2025-01-01")) for n in range(1000)]
    routes = [dict(route_id=n, snapshot_ts=at("2025-01-01")) for n in range(1000)]
    return create_raw_data(spark, raw_users=users, route_snapshots=routes).replacing(
        RIDES, rides_df
    )


def test_uses_skew_join_when_dimensions_are_too_large_to_broadcast(spark):
    with session_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        plan = get_executed_plan(
            Star(create_skewed_rides(spark)).rides.select("ride_id_nk")
        )
    assert "Broadcast" not in plan
    assert plan.count("Join(skew=true)") == 2


def test_deduplication_uses_partial_aggregation_and_predicate_pushdown(
    spark, sample_source
):
    plan = get_executed_plan(Star.from_folder(spark, sample_source).stg_positions)
    assert plan.count("Exchange") == 1
    assert re.search(
        r"Exchange.*partial_min.*PushedFilters: \[IsNotNull\(event_id\)",
        plan,
        re.DOTALL,
    )


def test_dimension_existence_check_reads_only_id_column(spark, sample_source):
    plan = get_executed_plan(
        named_queries()["mart_revenue_route_day"](spark, sample_source)
    )
    assert "ReadSchema: struct<user_id:bigint>" in plan
    assert plan.count("FileScan") == 3


def test_top_routes_uses_partial_window_group_limit(spark, sample_source):
    plan = get_executed_plan(named_queries()["mart_top_routes"](spark, sample_source))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "ride_telemetry",
        "ride_origin_destination",
        "vehicle_bunching",
        "tariff_change_impact",
        "scd2_classify",
        "dq_route_number_clash",
        "movement_quarantine",
    ],
)
def test_range_joins_avoid_cartesian_products(spark, awkward_source, name):
    plan = get_executed_plan(named_queries()[name](spark, awkward_source))
    assert not re.search("NestedLoop|Cartesian|Python", plan)
