"""Test helpers for comparing results and building small inputs."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from farelane.plans.definitions import get_sql_definition, with_dependency_ctes
from farelane.sources.raw import (
    EXPORT_PATHS,
    ENTITY_TABLES,
    MESSAGES,
    RawData,
    RawTable,
)
from farelane.sources.schemas import schema_of
from farelane.sources.tables import StoredTable, partition_of


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted


def assert_same_rows(found: list[tuple], wanted: list[tuple]) -> None:
    """Assert that both lists contain the same rows in any order, allowing for floating-point rounding error."""
    found = sorted(found, key=_sort_key)
    wanted = sorted(wanted, key=_sort_key)
    for actual, expected in zip(found, wanted):
        assert len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        ), f"{actual} != {expected}"
    assert len(found) == len(wanted)


def run_sql(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of raw tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in (*ENTITY_TABLES, MESSAGES):
            path = Path(table.path_in(source))
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def query_reference_rows(source: str, sql: str) -> list[tuple]:
    """Return the rows of a query that may reference the SQL definitions by name."""
    return run_sql(source, with_dependency_ctes(sql))[1]


def query_reference_pandas(source: str, name: str) -> pd.DataFrame:
    """Return the result of a named SQL definition, for checks that are easier in pandas."""
    columns, rows = run_sql(source, get_sql_definition(name))
    return pd.DataFrame(rows, columns=columns)


def collect_to_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def assert_matches_definition(df: DataFrame, name: str, source: str) -> None:
    """Assert that ``df`` has the same rows as the named SQL definition, comparing only the definition's columns."""
    columns, expected_rows = run_sql(source, get_sql_definition(name))
    assert_same_rows(rows_of(df, *columns), expected_rows)


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema. Uses Arrow, so no Python workers are needed."""
    schema = schema_of(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_raw_df(spark: SparkSession, table: RawTable, rows: list[dict]) -> DataFrame:
    """Create a raw table DataFrame from dicts, filling missing columns with null."""
    return create_df(
        spark, table.columns, [tuple(map(row.get, table.schema.names)) for row in rows]
    )


def create_raw_data(spark: SparkSession, **tables: list[dict]) -> RawData:
    """Create ``RawData`` from rows keyed by table name. Omitted tables are empty."""
    return RawData(
        spark, lambda table: create_raw_df(spark, table, tables.get(table.name, []))
    )


def write_dumps(bucket: Path, fare: float) -> str:
    """Write export files for one synthetic user with two rides to a bucket."""
    signup_time = at("2024-12-01")
    ride = dict(
        user_id=1,
        route_id=1,
        vehicle_id=101,
        end_time=signup_time,
        fare_amount=45,
        ride_duration_sec=60,
    )
    payment = dict(
        ride_id="a", user_id=1, amount=45.0, payment_method="card", status="success"
    )
    tables = {
        "raw_users": [
            dict(
                user_id=1,
                name="Ann",
                email="a@example.org",
                city="Orel",
                created_at=signup_time,
            )
        ],
        "route_snapshots": [
            dict(route_id=1, route_number="7", vehicle_type="bus", base_fare=fare)
        ],
        "raw_vehicles": [
            dict(vehicle_id=101, route_id=1, license_plate="X001", capacity=80)
        ],
        "raw_rides": [
            dict(ride, ride_id=f"r{day}", start_time=at(f"2025-01-{day}"))
            for day in (10, 20)
        ],
        "raw_payments": [
            dict(payment, payment_id="p", created_at="2025-01-10T10:00:00")
        ],
    }
    for table, path in EXPORT_PATHS.items():
        (bucket / path).parent.mkdir(parents=True)
        pq.write_table(pa.Table.from_pylist(tables[table.name]), bucket / path)
    return str(bucket)


@contextmanager
def partitions_read(table_name: str) -> Iterator[set[str]]:
    """Record which partitions of a stored table are read within the context."""
    partitions = set()
    original_rows_in = StoredTable.rows_in

    def rows_in_spy(table: StoredTable, folders: list[str]) -> DataFrame:
        if table.spec.name == table_name:
            partitions.update(map(partition_of, folders))
        return original_rows_in(table, folders)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "rows_in", rows_in_spy)
        yield partitions


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Interruption(Exception):
    """Simulated failure partway through a job."""


@contextmanager
def failing_to_publish(table_name: str) -> Iterator[None]:
    """Inject a failure just before a version of the table is published, and expect the block to raise."""
    original_publish = StoredTable.publish

    def failing_publish(table: StoredTable, *args, **kwargs) -> None:
        if table.spec.name == table_name:
            raise Interruption(f"interrupted at {table_name}")
        original_publish(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="interrupted at"
    ):
        patch.setattr(StoredTable, "publish", failing_publish)
        yield


def inject_concurrent_job(
    table: StoredTable, concurrent_job: Callable[[], None]
) -> None:
    """Patch the table to run ``concurrent_job`` once, between a writer's read and its write."""

    def patched_draft(df: DataFrame):
        del table.draft
        concurrent_job()
        return table.draft(df)

    table.draft = patched_draft


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of rows its Spark stages read from files."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def iter_stages_after(stage_id: int) -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = gateway.new_array(gateway.jvm.double, 0)
        stages_desc = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while (
            stages_desc.hasNext() and (stage := stages_desc.next()).stageId() > stage_id
        ):
            yield stage

    last_stage_id = next((stage.stageId() for stage in iter_stages_after(-1)), -1)
    job()
    return sum(stage.inputRecords() for stage in iter_stages_after(last_stage_id))


# Force small inputs to use the same plans as large ones: shuffle joins and many partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
