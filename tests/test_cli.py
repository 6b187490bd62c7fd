"""Test the CLI, from loading raw dumps of the operational tables to publishing marts."""

import subprocess
import sys
from decimal import Decimal
from pathlib import Path

import pytest

from farelane.cli import main
from farelane.plans.catalog import named_queries
from farelane.plans.facts.movement import WINDOW_KEY
from farelane.sources.raw import EXPORT_PATHS, RIDES
from farelane.streaming.fleet import FLEET_BOARD
from tests.awkward_data import LANDING_TIMES
from tests.helpers import (
    assert_matches_definition,
    assert_same_rows,
    at,
    query_reference_rows,
    rows_of,
    write_dumps,
)


def dump(folder: Path, fare: float) -> list[str]:
    """Write table dumps and return the --dump arguments for each file."""
    bucket = write_dumps(folder, fare)
    return [
        arg
        for table, path in EXPORT_PATHS.items()
        for arg in ("--dump", table.name, f"{bucket}/{path}")
    ]


@pytest.fixture
def run(spark, warehouse):
    def run_cli(*args: str) -> None:
        assert main([*args, "--warehouse", warehouse.location], spark) == 0

    return run_cli


def test_fare_change_between_dumps_splits_rides_across_route_versions(
    run, warehouse, tmp_path
):
    run("load", *dump(tmp_path / "first", fare=45.0), "--run-ts", "2025-01-01T00:00:00")
    run(
        "load",
        "--bucket",
        write_dumps(tmp_path / "second", fare=50.0),
        "--run-ts",
        "2025-01-15T15:00:00.7+03:00",
    )
    rides_df = warehouse.fact_ride.read().join(warehouse.dim_route.read(), "route_sk")
    assert rows_of(
        rides_df,
        "ride_id_nk",
        "ride_duration_sec",
        "base_fare",
        "valid_from",
        "is_current",
    ) == [
        ("r10", 60, Decimal(45), at("1900-01-01"), False),
        ("r20", 60, Decimal(50), at("2025-01-15 12:00"), True),
    ]


def test_lake_can_be_used_as_raw_rides_source(spark, awkward_source, tmp_path):
    path_options = [
        "--rides",
        RIDES.path_in(awkward_source),
        "--lake",
        RIDES.path_in(str(tmp_path)),
    ]
    assert main(["land", *path_options, "--delivery", "2025-01-20"], spark) == 0
    assert_matches_definition(
        named_queries()["stg_rides"](spark, str(tmp_path)), "stg_rides", awkward_source
    )


def test_query_does_not_overwrite_existing_output(spark, awkward_source, tmp_path):
    command = [
        "query",
        "dq_enum",
        "--source",
        awkward_source,
        "--output",
        str(tmp_path / "result"),
    ]
    assert [main(command, spark), main(command, spark)] == [0, 1]
    assert_matches_definition(
        spark.read.parquet(command[-1]), "dq_enum", awkward_source
    )


def test_query_parameters_are_parsed_to_correct_types(spark, awkward_source, tmp_path):
    output_path = str(tmp_path / "windows")
    options = [
        "--source",
        awkward_source,
        "--set",
        "minutes",
        "360",
        "--output",
        output_path,
    ]
    assert main(["query", "movement_5min", *options], spark) == 0
    reference_sql = """SELECT vehicle_id, route_number, time_bucket(INTERVAL 6 HOUR, event_time), count(*)
        FROM stg_vehicle_positions GROUP BY ALL"""
    actual = rows_of(spark.read.parquet(output_path), *WINDOW_KEY, "events_count")
    assert_same_rows(actual, query_reference_rows(awkward_source, reference_sql))


def test_publish_fails_without_output_when_warehouse_is_missing(spark, tmp_path):
    assert (
        main(
            [
                "publish",
                "--warehouse",
                str(tmp_path / "typo"),
                "--marts",
                str(tmp_path),
            ],
            spark,
        )
        == 1
    )
    assert not list(tmp_path.iterdir())


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == named_queries().keys()


def test_failed_job_exits_with_code_one(tmp_path):
    options = [
        "--source",
        str(tmp_path / "missing"),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    command = [sys.executable, "-m", "farelane", "load", *options]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=300
    )
    assert result.returncode == 1 and b"load failed" in result.stderr
    assert not (tmp_path / "warehouse").exists()
