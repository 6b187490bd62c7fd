"""Tests that loads shuffle and store long IDs in a compact form and skip change detection for new rows."""

from pathlib import Path

import pyarrow.parquet as pq

from farelane.functions.uuids import pack_id
from farelane.operators.constraints import repeated_long_keys
from farelane.plans.loads import incremental
from farelane.plans.star import Star
from farelane.sources.raw import PAYMENTS
from farelane.sources.tables import TableSpec
from tests.helpers import at, create_df, create_raw_data, create_raw_df, rows_of

# A synthetic UUID, plus edge-case strings that resemble a UUID or its 16-byte encoding.
UUID = "00f1e2d3-c4b5-4697-8879-6a5b4c3d2e00"
IDS = [
    UUID,
    UUID.upper(),
    f"{UUID}\n",
    UUID.replace("-", ""),
    "sixteen letters!",
    "поездка",
    "\0" * 16,
    "",
    None,
]


def test_ids_round_trip_through_table_with_packed_uuids(spark, warehouse):
    table = warehouse.table(
        TableSpec("tickets", "id string, day date", ("id",), "day", uuids=("id",))
    )
    df = create_df(
        spark, table.spec.columns, [(raw_id, at("2025-01-06").date()) for raw_id in IDS]
    )
    table.replace(df)
    assert rows_of(table.read()) == rows_of(df)
    assert [
        raw_id
        for raw_id, packed in df.select("id", pack_id("id")).collect()
        if len(packed or "") == 16
    ] == [UUID]
    files = Path(warehouse.location).rglob("*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}


def test_duplicate_long_keys_are_reported_in_full(spark):
    df = create_df(spark, "id string", [(raw_id,) for raw_id in IDS])
    assert rows_of(repeated_long_keys(df, ["id"])) == []
    assert rows_of(
        repeated_long_keys(df.union(create_df(spark, "id string", [(UUID,)])), ["id"])
    ) == [(UUID, 2)]


def test_upsert_compares_only_rows_with_existing_ids(spark, warehouse, monkeypatch):
    def upsert(status: str, landing_date: str, *ids: str) -> incremental.FactChanges:
        payment = dict(
            user_id=1,
            status=status,
            created_at=at("2025-01-06"),
            landed_at=at(landing_date),
        )
        batch_df = create_raw_df(
            spark,
            PAYMENTS,
            [dict(payment, payment_id=payment_id) for payment_id in ids],
        )
        return incremental.upsert_payments(warehouse, batch_df)

    def compare_states_spy(old, new, key, columns):
        if key == ["payment_id_nk"] and not old.isEmpty():
            compared_keys.extend(rows_of(new, *key))
        return original_compare_states(old, new, key, columns)

    compared_keys = []
    original_compare_states = incremental.compare_states
    warehouse.dim_user.replace(
        Star(
            create_raw_data(
                spark, raw_users=[dict(user_id=1, landed_at=at("2025-01-01"))]
            )
        ).dim_user
    )
    upsert("pending", "2025-01-07", "a", "b")
    monkeypatch.setattr(incremental, "compare_states", compare_states_spy)
    changes_df = upsert("success", "2025-01-08", "b", "c").report(["status"])

    assert compared_keys == [("b",)]
    assert rows_of(changes_df, "payment_id_nk", "merge_action") == [
        ("b", "updated"),
        ("c", "inserted"),
    ]
    stored_rows = rows_of(warehouse.fact_payment.read(), "payment_id_nk", "status")
    assert stored_rows == [("a", "pending"), ("b", "success"), ("c", "success")]
