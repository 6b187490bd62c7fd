"""Table definitions and integrity constraints for the warehouse star schema.

Fact tables store natural keys and timestamps alongside their surrogate keys. This denormalization is
cheap in a columnar format and lets most reports avoid joins entirely.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from farelane.functions.keys import entity_key, time_key, version_key
from farelane.operators.constraints import (
    find_constraint_violations,
    enforce_constraints,
    has_valid_keys,
    incomplete_rows,
    repeated_keys,
    repeated_long_keys,
)
from farelane.sources.basis import SourceLineage
from farelane.sources.batches import BatchFolders, MergeOnReadTable
from farelane.sources.files import Location
from farelane.sources.scratch import scratch_folder
from farelane.sources.tables import Draft, StoredTable, TableSpec

STAGED_RIDE_SCHEMA = """ride_id string, user_id bigint, route_id bigint, vehicle_id bigint,
    start_time timestamp_ntz, end_time timestamp_ntz, fare_amount decimal(10,2),
    ride_duration_sec int, is_completed boolean"""
STAGED_PAYMENT_SCHEMA = """payment_id string, ride_id string, user_id bigint, amount decimal(10,2),
    payment_method string, status string, created_at timestamp_ntz"""
STAGED_EVENT_SCHEMA = """event_id string, vehicle_id bigint, route_number string, event_time timestamp_ntz,
    latitude decimal(9,6), longitude decimal(9,6), speed_kmh decimal(6,2),
    passengers_estimated int, received_at timestamp_ntz"""
WINDOW_MEASURES_SCHEMA = """avg_speed_kmh decimal(6,2), max_speed_kmh decimal(6,2),
    avg_passengers_estimated decimal(10,2), events_count int"""

DIM_USER = TableSpec(
    "dim_user",
    """user_sk bigint, user_id_nk bigint, name string, email string, city string,
       created_at timestamp_ntz""",
    key=("user_id_nk",),
)
DIM_VEHICLE = TableSpec(
    "dim_vehicle",
    """vehicle_sk bigint, vehicle_id_nk bigint, route_id_nk bigint, license_plate string,
       capacity int""",
    key=("vehicle_id_nk",),
)
DIM_ROUTE = TableSpec(
    "dim_route",
    """route_sk bigint, route_id_nk bigint, valid_from timestamp_ntz, valid_to timestamp_ntz,
       is_current boolean, route_number string, vehicle_type string, base_fare decimal(10,2)""",
    key=("route_id_nk", "valid_from"),
)
DIM_DATETIME = TableSpec(
    "dim_datetime",
    """time_sk bigint, ts timestamp_ntz, date date, year int, month int, day int, hour int,
       minute int, day_of_week int, is_weekend boolean""",
    key=("ts",),
)
# ``as_staged`` preserves values dropped by dimension lookups, so rows can be corrected or relinked without raw data.
FACT_RIDE = TableSpec(
    "fact_ride",
    """ride_id_nk string, user_sk bigint, route_sk bigint, vehicle_sk bigint, start_time_sk bigint,
       end_time_sk bigint, user_id_nk bigint, route_id_nk bigint, route_valid_from timestamp_ntz,
       vehicle_id_nk bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, fare_amount decimal(10,2),
       ride_duration_sec int, is_completed boolean,
       as_staged struct<vehicle_id bigint, start_time timestamp_ntz, end_time timestamp_ntz,
                        landed_at timestamp_ntz>,
       load_dt timestamp_ntz, ride_date date""",
    key=("ride_id_nk",),
    partition_by="ride_date",
    uuids=("ride_id_nk",),
)
FACT_PAYMENT = TableSpec(
    "fact_payment",
    """payment_id_nk string, user_sk bigint, time_sk bigint, user_id_nk bigint, ride_id_nk string,
       created_ts timestamp_ntz, amount decimal(10,2), payment_method string, status string,
       as_staged struct<created_at timestamp_ntz, landed_at timestamp_ntz>,
       load_dt timestamp_ntz, payment_date date""",
    key=("payment_id_nk",),
    partition_by="payment_date",
    uuids=("payment_id_nk", "ride_id_nk"),
)
FACT_QUARANTINE = TableSpec(
    "fact_quarantine",
    f"""fact_name string, natural_key string, user_id bigint, route_id bigint,
        occurred_at timestamp_ntz, reason string,
        ride struct<{STAGED_RIDE_SCHEMA}, landed_at timestamp_ntz>,
        payment struct<{STAGED_PAYMENT_SCHEMA}, landed_at timestamp_ntz>, load_dt timestamp_ntz""",
    key=("fact_name", "natural_key"),
    partition_by="fact_name",
)
# Windows are keyed by the route number the vehicle reported; the route is looked up from that number.
FACT_VEHICLE_MOVEMENT = TableSpec(
    "fact_vehicle_movement",
    f"""id bigint, vehicle_sk bigint, route_sk bigint, time_sk bigint, vehicle_id_nk bigint,
        route_id_nk bigint, window_start timestamp_ntz, route_valid_from timestamp_ntz,
        {WINDOW_MEASURES_SCHEMA}, route_number string, load_dt timestamp_ntz, service_date date""",
    key=("vehicle_id_nk", "route_number", "window_start"),
    partition_by="service_date",
)
MOVEMENT_QUARANTINE = TableSpec(
    "movement_quarantine",
    f"""vehicle_id bigint, route_number string, window_start timestamp_ntz, {WINDOW_MEASURES_SCHEMA},
        reason string, load_dt timestamp_ntz, service_date date""",
    key=("vehicle_id", "route_number", "window_start"),
    partition_by="service_date",
)
# Source events for the movement fact, used to recompute windows when late events arrive.
POSITION_EVENTS = TableSpec(
    "stg_position_events",
    f"{STAGED_EVENT_SCHEMA}, service_date date",
    key=("event_id",),
    partition_by="service_date",
    uuids=("event_id",),
)
REJECTED_MESSAGES = TableSpec(
    "rejected_messages",
    "message_id bigint, received_at timestamp_ntz, payload string, outcome string, received_date date",
    key=("message_id",),
    partition_by="received_date",
)

DIMENSIONS = (DIM_DATETIME, DIM_USER, DIM_VEHICLE, DIM_ROUTE)
FACTS = (FACT_RIDE, FACT_PAYMENT, FACT_VEHICLE_MOVEMENT)
STAR_SCHEMA = (*DIMENSIONS, *FACTS)

# Constraints beyond each table's primary key.
SURROGATE_KEYS = {
    DIM_USER: "user_sk",
    DIM_VEHICLE: "vehicle_sk",
    DIM_ROUTE: "route_sk",
    DIM_DATETIME: "time_sk",
    FACT_VEHICLE_MOVEMENT: "id",
}
# Functions that loads use to derive a dimension's surrogate key from its primary key.
KEY_FUNCTIONS = {
    DIM_USER: entity_key,
    DIM_VEHICLE: entity_key,
    DIM_ROUTE: version_key,
    DIM_DATETIME: time_key,
}
NOT_NULL = {
    DIM_USER: ("user_sk",),
    DIM_VEHICLE: ("vehicle_sk",),
    DIM_ROUTE: ("route_sk", "valid_to", "is_current"),
    DIM_DATETIME: ("time_sk", "date"),
    FACT_RIDE: ("user_sk", "route_sk", "start_time_sk"),
    FACT_PAYMENT: ("user_sk", "time_sk"),
    FACT_VEHICLE_MOVEMENT: ("id", "vehicle_sk", "route_sk", "time_sk"),
}
FOREIGN_KEYS = {
    FACT_RIDE: {
        DIM_USER: ("user_sk",),
        DIM_ROUTE: ("route_sk",),
        DIM_VEHICLE: ("vehicle_sk",),
        DIM_DATETIME: ("start_time_sk", "end_time_sk"),
    },
    FACT_PAYMENT: {DIM_USER: ("user_sk",), DIM_DATETIME: ("time_sk",)},
    FACT_VEHICLE_MOVEMENT: {
        DIM_VEHICLE: ("vehicle_sk",),
        DIM_ROUTE: ("route_sk",),
        DIM_DATETIME: ("time_sk",),
    },
}


def _find_constraint_violations(
    spec: TableSpec, df: DataFrame, parent_keys: Mapping[TableSpec, DataFrame]
) -> dict[str, DataFrame]:
    required_cols = (*spec.key, *NOT_NULL.get(spec, ()))
    if spec in KEY_FUNCTIONS and has_valid_keys(
        df, SURROGATE_KEYS[spec], KEY_FUNCTIONS[spec](*spec.key), required_cols
    ):
        df = df.limit(0)
    find_duplicates = repeated_long_keys if spec.uuids else repeated_keys
    violations = {f"{spec.name} primary key": find_duplicates(df, spec.key)}
    if spec in SURROGATE_KEYS:
        violations[f"{spec.name} surrogate key"] = repeated_keys(
            df, [SURROGATE_KEYS[spec]]
        )
    if spec not in FOREIGN_KEYS:
        return violations | {
            f"{spec.name} not null": incomplete_rows(df, required_cols)
        }
    references = {
        parent.name: (FOREIGN_KEYS[spec].get(parent, ()), keys_df)
        for parent, keys_df in parent_keys.items()
    }
    return violations | {
        spec.name: find_constraint_violations(df, required_cols, references)
    }


class Warehouse:
    """The tables stored under one location. Defaults to a new warehouse in scratch space."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or scratch_folder(spark, "warehouse"))
        self.root = Location(spark, self.location)
        self._tables: dict[TableSpec, StoredTable] = {}
        self.dim_user = self.table(DIM_USER)
        self.dim_vehicle = self.table(DIM_VEHICLE)
        self.dim_route = self.table(DIM_ROUTE)
        self.dim_datetime = self.table(DIM_DATETIME)
        self.fact_ride = self.table(FACT_RIDE)
        self.fact_payment = self.table(FACT_PAYMENT)
        self.fact_quarantine = self.table(FACT_QUARANTINE)
        self.fact_vehicle_movement = self.table(FACT_VEHICLE_MOVEMENT)
        self.movement_quarantine = self.table(MOVEMENT_QUARANTINE)
        self.position_events = self.table(POSITION_EVENTS)
        self.rejected_messages = self.table(REJECTED_MESSAGES)

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the table for ``spec``. All threads of a job share one instance to avoid conflicts."""
        return self._tables.setdefault(
            spec, StoredTable(self.spark, self.location, spec)
        )

    def loaded(
        self, spec: TableSpec, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a table, raising LookupError if it is missing so that it isn't mistaken for an empty one."""
        if not self.table(spec).exists():
            raise LookupError(f"{spec.name} has not been loaded into {self.location}")
        return self.table(spec).read(partitions)

    def live(self, spec: TableSpec, batch_id: int | None = None) -> MergeOnReadTable:
        """Return a merge-on-read view of a table, including streaming upserts that haven't been compacted yet."""
        return MergeOnReadTable(self.table(spec), batch_id)

    def batches(self, spec: TableSpec) -> BatchFolders:
        """Return the micro-batch folders of an append-only streaming table."""
        return BatchFolders(self.root, spec)

    def note_links(self, *specs: TableSpec) -> None:
        """Mark these tables as up to date with the route and vehicle dimensions, so merges can skip the check."""
        for spec in specs:
            SourceLineage(self.table(spec), self.dim_route).note()
            SourceLineage(self.table(spec), self.dim_vehicle).note()

    def tables(self) -> list[StoredTable]:
        """Return the star schema, quarantine and event tables, plus any other table that has been opened."""
        return list(self._tables.values())

    def ride_dimensions(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the user, route and vehicle dimensions."""
        return self.dim_user.read(), self.dim_route.read(), self.dim_vehicle.read()

    def violations(self, tables: Mapping[TableSpec, DataFrame]) -> dict[str, DataFrame]:
        """Return the constraint violations in the given table contents, keyed by check name.

        All facts are checked against the same list of dimensions, so Spark reads and shuffles their keys only once.
        """
        parents = dict.fromkeys(
            parent for spec in tables for parent in FOREIGN_KEYS.get(spec, ())
        )
        parent_keys = {
            parent: self.table(parent).read().select(SURROGATE_KEYS[parent])
            for parent in parents
        }
        violations = {}
        for spec, df in tables.items():
            violations |= _find_constraint_violations(spec, df, parent_keys)
        return violations

    def publish_checked(self, *drafts: Draft) -> None:
        """Validate all drafts, then overwrite their tables. Raise IntegrityError on any constraint violation."""
        enforce_constraints(
            self.violations({draft.table.spec: draft.rows for draft in drafts})
        )
        for draft in drafts:
            draft.replace()

    def validate(self, specs: Iterable[TableSpec] = STAR_SCHEMA) -> None:
        """Raise IntegrityError if a stored table violates a unique, not-null or foreign key constraint."""
        enforce_constraints(
            self.violations({spec: self.table(spec).read() for spec in specs})
        )
