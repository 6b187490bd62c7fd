"""Tests for reading raw tables and Kafka topics, and writing to the data lake and scratch storage."""

from datetime import UTC, datetime

import pytest

from farelane.operators.constraints import IntegrityError
from farelane.session import run_concurrently
from farelane.sources import scratch
from farelane.sources.lake import LakeTable
from farelane.sources.raw import POSITIONS, RIDES, USERS, read_export, read_table
from farelane.sources.schemas import SchemaError
from farelane.sources.topic import KafkaTopic, kafka_records_to_messages
from tests.helpers import at, create_df, create_raw_df, rows_of


@pytest.mark.parametrize("missing", ["speed_kmh", "longitude"])
def test_read_table_raises_on_missing_column(spark, tmp_path, missing):
    path = str(tmp_path / "positions")
    create_df(spark, POSITIONS.columns.replace(missing, "other"), []).write.parquet(
        path
    )
    with pytest.raises(SchemaError, match=missing):
        read_table(spark, POSITIONS, path)


def test_read_export_casts_to_declared_schema(spark, tmp_path):
    path = str(tmp_path / "users")
    signup_time = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    schema = (
        "city string, user_id string, name string, email string, created_at timestamp"
    )
    create_df(
        spark,
        schema,
        [("x", "7", "n", "e", signup_time), ("y", "seven", "n", "e", None)],
    ).write.parquet(path)
    users_df = read_export(spark, USERS, path, arrived_at=at("2025-01-01"))
    assert users_df.schema.simpleString() == USERS.schema.simpleString()
    assert rows_of(users_df, "user_id", "created_at") == [
        (7, at("2024-03-10 02:30")),
        (None, None),
    ]


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    timestamp = datetime(2025, 1, 15, 8, tzinfo=UTC)
    records = [(0, 5, timestamp, "Я".encode()), (1, 5, timestamp, None)]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    assert set(
        rows_of(kafka_records_to_messages(create_df(spark, schema, records)))
    ) == {
        (5, at("2025-01-15 08:00"), "Я"),
        (2**48 + 5, at("2025-01-15 08:00"), None),
    }
    options = KafkaTopic(
        "broker:9092", options={"maxOffsetsPerTrigger": "9"}
    ).reader_options()
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == (
        "vehicle_positions",
        "9",
    )


def test_lake_preserves_source_duplicates_and_completes_partial_delivery_idempotently(
    spark, tmp_path
):
    lake = LakeTable(spark, str(tmp_path), RIDES, "start_time", "ride_date")
    ride = dict(
        ride_id="a",
        start_time=at("2025-01-01 10:00:00.000001"),
        fare_amount=float("nan"),
    )
    first_delivery = [ride, ride, dict(ride_id="undated")]
    for delivery_id, rows in (
        ("one", first_delivery[:1]),
        ("one", first_delivery),
        ("two", [ride]),
        ("one", first_delivery),
    ):
        lake.land(create_raw_df(spark, RIDES, rows), delivery_id)
    assert rows_of(lake.read(), "delivery", "ride_id", "start_time") == [
        ("one", "a", ride["start_time"]),
        ("one", "a", ride["start_time"]),
        ("one", "undated", None),
        ("two", "a", ride["start_time"]),
    ]
    assert (tmp_path / "ride_date=2025-01-01").is_dir()
    with pytest.raises(ValueError):
        lake.land(create_raw_df(spark, RIDES, first_delivery), "../outside")


def patch_checkpoint_dir(spark, monkeypatch, checkpoint_dir: str | None) -> None:
    """Patch the checkpoint directory lookups, since the setting cannot be changed on a running session."""
    original_get = spark.conf.get
    overrides = {"spark.checkpoint.dir": checkpoint_dir}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *default: overrides.get(key, original_get(key, *default)),
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "_application_folders", {})


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, monkeypatch, tmp_path
):
    (tmp_path / "theirs.txt").write_text("not ours")
    patch_checkpoint_dir(spark, monkeypatch, str(tmp_path))
    with scratch.scratch_scope(spark):
        assert run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3)).count()
        ) == [3]
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*.*")] == ["theirs.txt"]


def test_materialize_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    patch_checkpoint_dir(spark, monkeypatch, None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.materialize(spark.range(3))
