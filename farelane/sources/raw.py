"""Raw table definitions and their batch and streaming readers."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType, TimestampType

from farelane.functions.timestamps import to_timestamp_ntz, instant
from farelane.sources.files import Location
from farelane.sources.schemas import require_columns, schema_of

FILES_PER_BATCH = 1_000
BYTES_PER_BATCH = 128 * 2**20


@dataclass(frozen=True)
class RawTable:
    """Source table definition. Only the ``arrival`` column is guaranteed to be non-null.

    ``key`` is the natural key, but the source may contain duplicates. Rows with a null in a ``required``
    column are invalid. ``optional`` columns are read only if present in the source.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    arrival: str
    optional: str | None = None

    @property
    def schema(self) -> StructType:
        return schema_of(self.columns)

    def path_in(self, base_path: str) -> str:
        return f"{str(base_path).rstrip('/')}/{self.name}.parquet"

    def optional_fields(self, source_schema: StructType) -> list[StructField]:
        """Return the optional fields present in ``source_schema``."""
        optional_schema = schema_of(self.optional) if self.optional else []
        return [field for field in optional_schema if field.name in source_schema.names]


USERS = RawTable(
    "raw_users",
    """user_id bigint, name string, email string, city string, created_at timestamp_ntz,
       landed_at timestamp_ntz""",
    key=("user_id",),
    required=("user_id",),
    arrival="landed_at",
)
ROUTES = RawTable(
    "route_snapshots",
    """route_id bigint, route_number string, vehicle_type string, base_fare double,
       snapshot_ts timestamp_ntz""",
    key=("route_id", "snapshot_ts"),
    required=("route_id",),
    arrival="snapshot_ts",
)
VEHICLES = RawTable(
    "raw_vehicles",
    """vehicle_id bigint, route_id bigint, license_plate string, capacity bigint,
       landed_at timestamp_ntz""",
    key=("vehicle_id",),
    required=("vehicle_id",),
    arrival="landed_at",
)
RIDES = RawTable(
    "raw_rides",
    """ride_id string, user_id bigint, route_id bigint, vehicle_id bigint, start_time timestamp_ntz,
       end_time timestamp_ntz, fare_amount double, landed_at timestamp_ntz""",
    key=("ride_id",),
    required=("ride_id", "user_id", "route_id", "start_time"),
    arrival="landed_at",
    optional="ride_duration_sec bigint",
)
PAYMENTS = RawTable(
    "raw_payments",
    """payment_id string, ride_id string, user_id bigint, amount double, payment_method string,
       status string, created_at timestamp_ntz, landed_at timestamp_ntz""",
    key=("payment_id",),
    required=("payment_id", "user_id", "created_at"),
    arrival="landed_at",
)
POSITIONS = RawTable(
    "vehicle_positions",
    """event_id string, vehicle_id bigint, route_number string, event_time timestamp_ntz,
       coordinates struct<latitude double, longitude double>, speed_kmh double,
       passengers_estimated int, received_at timestamp_ntz""",
    key=("event_id",),
    required=("event_id", "vehicle_id", "event_time"),
    arrival="received_at",
)
MESSAGES = RawTable(
    "position_messages",
    "message_id bigint, received_at timestamp_ntz, payload string",
    key=("message_id",),
    required=("message_id",),
    arrival="received_at",
)

# Tables that contain entities rather than undecoded messages.
ENTITY_TABLES = (USERS, ROUTES, VEHICLES, RIDES, PAYMENTS, POSITIONS)
# Paths of the operational database exports, relative to the bucket root.
EXPORT_PATHS = {
    USERS: "users/users.parquet",
    ROUTES: "routes/routes.parquet",
    VEHICLES: "vehicles/vehicles.parquet",
    RIDES: "rides/data.parquet",
    PAYMENTS: "payments/payments.parquet",
}


def read_table(spark: SparkSession, table: RawTable, path: str) -> DataFrame:
    """Read a Parquet file or folder with the table's declared schema; fail if a column is missing."""
    source_schema = spark.read.parquet(path).schema
    require_columns(source_schema, table.schema, table.name)
    read_schema = StructType([*table.schema, *table.optional_fields(source_schema)])
    return spark.read.schema(read_schema).parquet(path).selectExpr(*read_schema.names)


def read_export(
    spark: SparkSession, table: RawTable, path: str, arrived_at: datetime
) -> DataFrame:
    """Read a loosely typed export of an operational table, adding ``arrived_at`` as its arrival column.

    Columns are cast to their declared types; values that fail the cast become null.
    """
    export_df = spark.read.parquet(path)
    fields = [field for field in table.schema if field.name != table.arrival]
    require_columns(export_df.schema, StructType(fields), path)

    def cast_field(field: StructField) -> Column:
        column = col(field.name)
        if export_df.schema[field.name].dataType == TimestampType():
            column = to_timestamp_ntz(column)
        return column.try_cast(field.dataType).alias(field.name)

    return export_df.select(
        *map(cast_field, fields + table.optional_fields(export_df.schema)),
        instant(arrived_at).alias(table.arrival),
    )


def stream_table(
    spark: SparkSession,
    table: RawTable,
    path: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream.

    A backlog is processed in micro-batches of ``files_per_batch`` files, or in one batch if that is None.
    Spark accepts only one limit, so ``bytes_per_batch`` takes precedence. A file larger than the byte
    limit gets its own batch.
    """
    if Location(spark, path).is_file():
        # The file stream source accepts only folders and globs, so convert the file path to a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    elif files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class RawData:
    """Input tables for one run, loaded lazily. For example, ``raw[RIDES]`` returns the raw rides."""

    def __init__(self, spark: SparkSession, read_fn: Callable[[RawTable], DataFrame]):
        self.spark = spark
        self._read = cache(read_fn)
        self._last_arrivals: dict[RawTable, datetime | None] = {}

    def __getitem__(self, table: RawTable) -> DataFrame:
        return self._read(table)

    @classmethod
    def from_folder(cls, spark: SparkSession, base_path: str) -> "RawData":
        """Read tables from a folder or bucket containing ``<table>.parquet`` files or folders."""
        return cls(
            spark, lambda table: read_table(spark, table, table.path_in(base_path))
        )

    @classmethod
    def from_export(
        cls, spark: SparkSession, paths: Mapping[str, str], arrived_at: datetime
    ) -> "RawData":
        """Read an operational database export, given a mapping of table names to paths."""
        return cls(
            spark,
            lambda table: read_export(spark, table, paths[table.name], arrived_at),
        )

    @classmethod
    def from_bucket(
        cls, spark: SparkSession, bucket: str, arrived_at: datetime
    ) -> "RawData":
        """Read an operational database export from the standard ``EXPORT_PATHS`` in a bucket or folder."""
        paths = {
            table.name: (Location(spark, bucket) / path).uri
            for table, path in EXPORT_PATHS.items()
        }
        return cls.from_export(spark, paths, arrived_at)

    def arrived_until(self, cutoff: datetime) -> "RawData":
        """Filter every table to rows that arrived at or before ``cutoff``."""
        return RawData(
            self.spark, lambda t: self[t].filter(col(t.arrival) <= instant(cutoff))
        )

    def arrived_after(self, cutoff: datetime) -> "RawData":
        """Filter every table to rows that arrived after ``cutoff``."""
        return RawData(
            self.spark, lambda t: self[t].filter(col(t.arrival) > instant(cutoff))
        )

    def replacing(self, table: RawTable, df: DataFrame) -> "RawData":
        """Return a copy with ``table`` overridden by ``df``."""
        return RawData(
            self.spark, lambda requested: df if requested == table else self[requested]
        )

    def last_arrival(self, table: RawTable) -> datetime | None:
        """Return the table's latest arrival timestamp, or None if it is empty."""
        if table not in self._last_arrivals:
            self._last_arrivals[table] = (
                self[table].agg(F.max(table.arrival)).first()[0]
            )
        return self._last_arrivals[table]
