"""Tests for cleaning raw rows and decoding messages in the staging layer."""

import json
import math
from decimal import Decimal

from farelane.plans.staging import cleaning
from farelane.plans.staging.load import ingest_messages
from farelane.plans.staging.messages import decode_messages
from farelane.sources.raw import MESSAGES, PAYMENTS, POSITIONS, RIDES, read_table
from tests.helpers import at, create_raw_df, rows_of

MONDAY = at("2025-01-06")
TUESDAY = at("2025-01-07")
RIDE = dict(
    ride_id="r",
    user_id=1,
    route_id=1,
    start_time=at("2025-01-05 10:00:00.9"),
    landed_at=MONDAY,
)
EVENT = dict(
    event_id="e",
    vehicle_id=2**40,
    route_number="Я-1",
    event_time="2025-01-15T08:30:05Z",
    coordinates=dict(latitude=55.7500005, longitude=-37.6),
    speed_kmh=12.345,
    passengers_estimated=7,
)


def messages(spark, *payloads):
    rows = [
        dict(message_id=n, received_at=MONDAY, payload=payload)
        for n, payload in enumerate(payloads)
    ]
    return create_raw_df(spark, MESSAGES, rows)


def decode_payloads(spark, *payloads):
    return decode_messages(messages(spark, *payloads)).orderBy("message_id").collect()


def test_stage_rides_keeps_latest_valid_record_including_nulls(spark):
    ride_versions = [
        RIDE | dict(vehicle_id=5, fare_amount=45.0),
        RIDE | dict(landed_at=TUESDAY, fare_amount=50.0),
        RIDE | dict(landed_at=at("2025-01-08"), user_id=None),
    ]
    staged_df = cleaning.stage_rides(create_raw_df(spark, RIDES, ride_versions))
    assert rows_of(staged_df, "vehicle_id", "fare_amount", "is_completed") == [
        (None, Decimal("50.00"), False)
    ]


def test_duration_is_derived_from_whole_seconds_unless_provided_by_source(
    spark, tmp_path
):
    raw_df = create_raw_df(
        spark, RIDES, [RIDE | dict(end_time=at("2025-01-05 10:00:02.1"))]
    )
    assert cleaning.stage_rides(raw_df).first().ride_duration_sec == 2
    path = str(tmp_path / "rides")
    raw_df.selectExpr("*", "600L AS ride_duration_sec").write.parquet(path)
    assert (
        cleaning.stage_rides(read_table(spark, RIDES, path)).first().ride_duration_sec
        == 600
    )


def test_invalid_amounts_become_null_without_dropping_rows(spark):
    amounts = [1.005, -2.675, 99999999.994, 99999999.995, math.nan, -math.inf]
    payment = dict(user_id=1, created_at=MONDAY, landed_at=MONDAY)
    rows = [
        payment | dict(payment_id=str(n), amount=amount)
        for n, amount in enumerate(amounts)
    ]
    staged_rows = rows_of(
        cleaning.stage_payments(create_raw_df(spark, PAYMENTS, rows)),
        "payment_id",
        "amount",
    )
    assert [str(amount) for _, amount in staged_rows] == [
        "1.01",
        "-2.68",
        "99999999.99",
        "None",
        "None",
        "None",
    ]


def test_stage_positions_keeps_earliest_received_duplicate(spark):
    event = dict(event_id="e", vehicle_id=1, event_time=MONDAY)
    duplicates = [
        event | dict(received_at=TUESDAY, speed_kmh=1.0),
        event | dict(received_at=MONDAY),
    ]
    staged_df = cleaning.stage_positions(create_raw_df(spark, POSITIONS, duplicates))
    assert rows_of(staged_df, "received_at", "speed_kmh", "latitude") == [
        (MONDAY, None, None)
    ]


def test_decoding_tolerates_formatting_quoted_numbers_and_extra_fields(spark):
    quoted_event = EVENT | dict(
        vehicle_id=str(2**40), speed_kmh="12.345", passengers_estimated="7"
    )
    payloads = [
        json.dumps(EVENT),
        "\n"
        + json.dumps(dict(reversed(EVENT.items())), ensure_ascii=False, indent=2)
        + " ",
        json.dumps(
            quoted_event
            | dict(coordinates=dict(longitude="-3.76e1", latitude="55.7500005"))
        ),
        json.dumps(
            EVENT
            | dict(SPEED_KMH=1, extra=[dict(speed_kmh=2)] * 2_000, unparsed="x", seal=0)
        ),
    ]
    readings = (Decimal("55.750001"), Decimal("-37.6"), Decimal("12.35"), 7)
    expected = ("e", 2**40, "Я-1", at("2025-01-15 08:30:05"), *readings)
    assert [row[:8] for row in decode_payloads(spark, *payloads)] == [expected] * len(
        payloads
    )


def test_payload_is_malformed_unless_single_json_object(spark):
    # These payloads are corrupted on purpose.
    payload = json.dumps(EVENT)
    malformed = [
        None,
        "",
        "null",
        "7",
        '"text"',
        payload[:-1],
        f"[{payload}]",
        f"{payload} x",
        f"{payload},{payload}",
    ]
    malformed += [
        payload.replace('"', "'"),
        payload.replace("12.345", "NaN"),
        payload + '],"seal":0}',
    ]
    assert [row.outcome for row in decode_payloads(spark, *malformed)] == [
        "malformed"
    ] * len(malformed)


def test_invalid_field_becomes_null_without_affecting_other_fields(spark):
    invalid_required = [
        dict(vehicle_id=1.5),
        dict(vehicle_id=2**63),
        dict(event_id=None),
        dict(event_time="2025-02-30T10:00:00Z"),
        dict(event_time="2025-01-15T24:00:00Z"),
        dict(event_time="2025-01-15 08:30:05"),
    ]
    rows = decode_payloads(
        spark, *(json.dumps(EVENT | override) for override in invalid_required), "{}"
    )
    assert {row.outcome for row in rows} == {"incomplete"}

    invalid_optional = dict(
        coordinates="no fix", speed_kmh="1d", passengers_estimated=2.5
    )
    out_of_range = dict(
        coordinates=dict(latitude=1e3), speed_kmh=65535, passengers_estimated=2**31
    )
    for row in decode_payloads(
        spark, json.dumps(EVENT | invalid_optional), json.dumps(EVENT | out_of_range)
    ):
        assert (row.outcome, row.route_number) == ("accepted", "Я-1")
        assert {
            row.latitude,
            row.longitude,
            row.speed_kmh,
            row.passengers_estimated,
        } == {None}


def test_decoding_does_not_coerce_between_objects_and_strings(spark):
    payloads = [
        json.dumps(EVENT | dict(event_id=value))
        for value in ({"a": 1}, [], True, '{"a":1}', "[]", "true")
    ]
    assert [row.event_id for row in decode_payloads(spark, *payloads)] == [
        None,
        None,
        None,
        '{"a":1}',
        "[]",
        "true",
    ]
    mistyped_fields = dict(
        route_number={"a": 1}, coordinates=json.dumps(EVENT["coordinates"])
    )
    (row,) = decode_payloads(spark, json.dumps(EVENT | mistyped_fields))
    assert (row.outcome, row.route_number, row.latitude, row.passengers_estimated) == (
        "accepted",
        None,
        None,
        7,
    )


def test_rejected_messages_are_stored_idempotently_with_payload_and_reason(
    spark, warehouse
):
    for _ in range(2):
        assert (
            ingest_messages(
                messages(spark, json.dumps(EVENT), "{", "{}"), warehouse
            ).count()
            == 1
        )
    rejected_rows = rows_of(
        warehouse.rejected_messages.read(), "message_id", "payload", "outcome"
    )
    assert rejected_rows == [(1, "{", "malformed"), (2, "{}", "incomplete")]
