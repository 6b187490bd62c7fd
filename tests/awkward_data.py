"""Generators for small raw tables dominated by edge cases.

Values are drawn from low-cardinality domains to produce duplicate keys, ties and boundary timestamps.
All names, addresses and corrupted payloads are synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_REAL = pa.float64()
_TIME = pa.timestamp("us")
SCHEMAS = {
    "raw_users": dict(
        user_id=_ID,
        name=_TEXT,
        email=_TEXT,
        city=_TEXT,
        created_at=_TIME,
        landed_at=_TIME,
    ),
    "route_snapshots": dict(
        route_id=_ID,
        route_number=_TEXT,
        vehicle_type=_TEXT,
        base_fare=_REAL,
        snapshot_ts=_TIME,
    ),
    "raw_vehicles": dict(
        vehicle_id=_ID, route_id=_ID, license_plate=_TEXT, capacity=_ID, landed_at=_TIME
    ),
    "raw_rides": dict(
        ride_id=_TEXT,
        user_id=_ID,
        route_id=_ID,
        vehicle_id=_ID,
        start_time=_TIME,
        end_time=_TIME,
        fare_amount=_REAL,
        landed_at=_TIME,
    ),
    "raw_payments": dict(
        payment_id=_TEXT,
        ride_id=_TEXT,
        user_id=_ID,
        amount=_REAL,
        payment_method=_TEXT,
        status=_TEXT,
        created_at=_TIME,
        landed_at=_TIME,
    ),
    "vehicle_positions": dict(
        event_id=_TEXT,
        vehicle_id=_ID,
        route_number=_TEXT,
        event_time=_TIME,
        coordinates=pa.struct({"latitude": _REAL, "longitude": _REAL}),
        speed_kmh=_REAL,
        passengers_estimated=pa.int32(),
        received_at=_TIME,
    ),
    "position_messages": dict(message_id=_ID, received_at=_TIME, payload=_TEXT),
}

SNAPSHOT_TIMES = [
    datetime(2024, 12, 16, 12) + timedelta(weeks=week) for week in range(6)
]
LANDING_TIMES = [
    datetime(2024, 12, 20, 4),
    datetime(2024, 12, 30, 12),
    datetime(2025, 1, 15, 4),
]
# A fare change, a year boundary, a rush hour, a Sunday night, a DST gap and the Unix epoch.
HOT_TIMESTAMPS = [
    datetime(2024, 12, 30, 12),
    datetime(2025, 1, 1),
    datetime(2025, 1, 7, 10),
    datetime(2025, 1, 13),
    datetime(2024, 3, 10, 2, 30),
    datetime(1970, 1, 1),
]
LARGE_ID = 2**40 + 7
AMOUNTS = [
    45.0,
    45.0,
    50.0,
    50.0,
    1.005,
    -2.675,
    0.0,
    99999999.995,
    math.nan,
    math.inf,
    1e-9,
]
ROUTE_NUMBERS = ["7", "7", "7", "A-1", "А-1", "a-1", " 7", "", "12"]
# A city centre, both sides of the antimeridian, the pole, no GPS fix, and out-of-range values.
COORDINATES = [(55.75, 37.6)] * 6 + [
    (-16.8, 179.999),
    (-16.8, -179.999),
    (89.999, 10.0),
    (0.0, 0.0),
    (95.0, 1e4),
]


class _RandomSampler(random.Random):
    def pick(self, values, nulls: float = 0.06):
        return None if self.random() < nulls else self.choice(list(values))

    def hot(self, upper_bound: int, nulls: float = 0.04):
        """Sample a skewed ID, where hot key 1 accounts for a third of the rows."""
        return (
            1
            if self.random() < 1 / 3
            else self.pick([*range(2, upper_bound), LARGE_ID, -3], nulls)
        )

    def moment(self, step_seconds: int, max_steps: int) -> datetime:
        offset = timedelta(
            seconds=step_seconds * self.randint(-max_steps, max_steps)
            + self.choice([0, 0, 0, 0, 1, -1])
        )
        return (
            self.choice(HOT_TIMESTAMPS)
            + offset
            + timedelta(microseconds=self.choice([0, 0, 0, 1, 999_999]))
        )


def _generate_user(rng: _RandomSampler) -> dict:
    return dict(
        user_id=rng.hot(24),
        name=rng.pick(["Ann", "Яна", "", 'a "b"\nc', "😀", "\uff21"]),
        email=rng.pick(
            [
                "a@example.org",
                " A@Example.org ",
                "É@example.org",
                "é@example.org",
                "  ",
                "x\t",
            ]
        ),
        city=rng.pick(["Orel", "orel", "Орёл", "Оре\u0308л", ""], nulls=0.2),
        created_at=rng.pick([rng.moment(600, 3)]),
        landed_at=rng.choice(LANDING_TIMES),
    )


def _generate_route_snapshots(rng: _RandomSampler) -> list[dict]:
    snapshot_rows = []
    for route_id in [*range(1, 14), LARGE_ID, None]:
        state = {}
        for snapshot_ts in SNAPSHOT_TIMES[rng.choice([0, 0, 0, 2, 4]) :]:
            new_values = dict(
                route_number=rng.pick(ROUTE_NUMBERS, 0.15),
                vehicle_type=rng.pick(["bus", "bus", "tram", "Bus"], 0.15),
                base_fare=rng.pick(AMOUNTS, 0.15),
            )
            state = {
                k: state[k] if state and rng.random() < 0.7 else v
                for k, v in new_values.items()
            }
            for values in rng.choice(
                [[state]] * 6 + [[], [state, state], [state, new_values]]
            ):
                snapshot_rows.append(
                    dict(route_id=route_id, snapshot_ts=snapshot_ts, **values)
                )
    single_snapshot_route = dict(
        route_id=14, route_number="12", vehicle_type="metro", base_fare=50.0
    )
    return [*snapshot_rows, dict(single_snapshot_route, snapshot_ts=SNAPSHOT_TIMES[2])]


def _generate_vehicle(rng: _RandomSampler) -> dict:
    return dict(
        vehicle_id=rng.pick([*range(1, 10), LARGE_ID]),
        route_id=rng.pick([1, 2, 3, 99], 0.15),
        license_plate=rng.pick(["X001", "x001 ", ""]),
        capacity=rng.pick([20, 20, 20, 40, 40, 0, -5, 2**31]),
        landed_at=rng.choice(LANDING_TIMES),
    )


def _generate_ride(rng: _RandomSampler) -> dict:
    start_time = rng.moment(600, 18)
    duration_sec = rng.pick(
        [0, 60, 600, 600, 600, 1200, 1200, -600, 4 * 86_400, 80 * 365 * 86_400], 0.1
    )
    return dict(
        ride_id=rng.pick([f"r{rng.randrange(700)}"], 0.02),
        user_id=rng.hot(27),
        route_id=rng.hot(17),
        vehicle_id=rng.hot(12),
        start_time=rng.pick([start_time], 0.02),
        end_time=(
            None
            if duration_sec is None
            else start_time.replace(microsecond=0) + timedelta(seconds=duration_sec)
        ),
        fare_amount=rng.pick(AMOUNTS),
        landed_at=rng.choice(LANDING_TIMES),
    )


def _generate_payment(rng: _RandomSampler, ride: dict) -> dict:
    delay = timedelta(
        microseconds=rng.choice([0, -1, 30_000_000, 3_600_000_000, 3_600_000_001])
    )
    return dict(
        payment_id=rng.pick([f"p{rng.randrange(900)}"], 0.02),
        ride_id=rng.pick([ride["ride_id"]] * 8 + ["r1", "unheard-of"]),
        user_id=rng.pick([ride["user_id"]], 0.02),
        amount=rng.pick([ride["fare_amount"]] * 20 + AMOUNTS),
        payment_method=rng.pick(["card", "card", "sbp", "wallet", "CARD", ""]),
        status=rng.pick(
            ["success"] * 5 + ["failed", "failed", "pending", "Success", "error " * 900]
        ),
        created_at=rng.pick([(ride["end_time"] or rng.moment(60, 5)) + delay], 0.02),
        landed_at=rng.choice(LANDING_TIMES),
    )


def _generate_position(rng: _RandomSampler, ids: int) -> dict:
    event_time, (lat, lon) = rng.moment(60, rng.choice([3, 3, 30])), rng.choice(
        COORDINATES
    )
    step = rng.choice([0, 0.0005, 0.0005, 0.0013])
    coordinates = dict(
        latitude=rng.pick(
            [lat + step * rng.randint(-2, 2)] * 30 + [math.nan, 55.7500005], 0.02
        ),
        longitude=rng.pick([lon + step * rng.randint(-2, 2)], 0.02),
    )
    return dict(
        event_id=rng.pick([f"e{rng.randrange(ids)}"], 0.02),
        vehicle_id=rng.hot(12),
        route_number=rng.pick(ROUTE_NUMBERS),
        event_time=rng.pick([event_time], 0.02),
        coordinates=rng.pick([coordinates], 0.03),
        speed_kmh=rng.pick(
            [0.0] * 6
            + [4.995, 5.0, 10.01, 33.33, 150.0, -1.0, 255.0, 65535.0, math.nan]
        ),
        passengers_estimated=rng.pick([0, 7, 20, 21, 40, 55, -1] * 30 + [2**31 - 1]),
        received_at=event_time
        + timedelta(seconds=rng.choice([0, 5, 5, 5, 900, 172_800, -10_800])),
    )


def _generate_payload(rng: _RandomSampler, event: dict) -> str | None:
    body = {name: value for name, value in event.items() if name != "received_at"}
    body["event_time"] = (
        event["event_time"] and f"{event['event_time']:%Y-%m-%dT%H:%M:%S}Z"
    )
    body |= rng.choice(
        [{}] * 24
        + [
            {"vehicle_id": value}
            for value in (str(event["vehicle_id"]), 1.5, "unset", 2**63)
        ]
        + [
            {"event_time": value}
            for value in ("2025-02-30T10:00:00Z", "2025-01-13 10:00:00", "")
        ]
        + [{"speed_kmh": value} for value in ("12.345", "n/a", 1e3, [1], "1d")]
        + [{"passengers_estimated": value} for value in ("9", "many", 2.5, 2**31)]
        + [{"coordinates": "no fix"}, {"extra": {"speed_kmh": 99}}, {"SPEED_KMH": 99}]
        + [
            {"event_id": {"a": 1}},
            {"event_id": []},
            {"route_number": {}},
            {"coordinates": '{"latitude": 5}'},
        ]
    )
    fields = rng.sample(list(body.items()), len(body))
    text = json.dumps(
        dict(fields),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, None, 1]),
    )
    text = text.replace("NaN", '"NaN"')
    malformed = [
        text[:-1],
        text[:25],
        f"[{text}]",
        f"{text} x",
        text + text,
        text.replace('"', "'"),
        "",
        "null",
    ]
    return rng.pick([text] * 70 + malformed, 0.01)


def generate_raw_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all seven raw tables."""
    rng = _RandomSampler(seed)
    rides = [_generate_ride(rng) for _ in range(900)]
    streamed_events = [_generate_position(rng, ids=2_600) for _ in range(900)]
    tables = {
        "raw_users": [_generate_user(rng) for _ in range(90)],
        "route_snapshots": _generate_route_snapshots(rng),
        "raw_vehicles": [_generate_vehicle(rng) for _ in range(24)],
        "raw_rides": rides,
        "raw_payments": [_generate_payment(rng, rng.choice(rides)) for _ in range(900)],
        "vehicle_positions": [_generate_position(rng, ids=2_000) for _ in range(2_200)],
    }
    tables_with_duplicates = {
        name: rows + rng.sample(rows, len(rows) // 10) for name, rows in tables.items()
    }
    tables_with_duplicates["position_messages"] = [
        dict(
            message_id=message_id,
            received_at=event["received_at"],
            payload=_generate_payload(rng, event),
        )
        for message_id, event in enumerate(streamed_events)
    ]
    return tables_with_duplicates


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of a raw table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all raw tables to a directory. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_file(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)
