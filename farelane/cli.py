"""Command-line interface with one subcommand per schedulable job.

Locations are directories or URIs on any Hadoop-compatible file system. A failed job exits with code 1.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farelane.functions.timestamps import run_instant, utc_instant
from farelane.plans.catalog import named_queries
from farelane.plans.loads.backfill import backfill
from farelane.plans.loads.batch import load_warehouse, table_counts
from farelane.plans.loads.cycle import run_cycle
from farelane.plans.loads.database import export_warehouse, import_routes, load_database
from farelane.plans.loads.export import export_tables
from farelane.plans.loads.incremental import (
    backfill_late_snapshot,
    merge_incremental_batch,
)
from farelane.plans.loads.movement import load_movement
from farelane.plans.loads.upkeep import compact, find_unused_folders
from farelane.plans.marts.publishing import (
    publish_marts,
    read_published_marts,
    refresh_daily_revenue,
)
from farelane.plans.quality.history import validate_route_history
from farelane.plans.staging.load import load_staging
from farelane.plans.star import Star
from farelane.plans.warehouse import Warehouse
from farelane.session import build_session
from farelane.sources.database import Database
from farelane.sources.lake import LakeTable
from farelane.sources.raw import FILES_PER_BATCH, RIDES, RawData, read_table
from farelane.sources.topic import MessageFolder, MessageSource, KafkaTopic
from farelane.streaming import jobs

log = logging.getLogger("farelane")

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

_MAX_DISPLAY_ROWS = 30
_MESSAGES_PER_BATCH = 50_000_000
_PARAMETER_PARSERS = {datetime: utc_instant, date: date.fromisoformat, int: int}


def _read_raw_data(spark: SparkSession, options: Options) -> RawData:
    if options.bucket:
        return RawData.from_bucket(spark, options.bucket, options.run_ts)
    if options.dump:
        return RawData.from_export(spark, dict(options.dump), options.run_ts)
    return RawData.from_folder(spark, options.source)


def _open_existing_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    """Open the warehouse or raise if it is missing, so a mistyped path isn't treated as an empty warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    if (
        not any(table.exists() for table in warehouse.tables())
        and not (warehouse.root / "_checkpoints").exists()
    ):
        raise ValueError(f"there is no warehouse at {options.warehouse}")
    return warehouse


def _get_message_source(options: Options) -> MessageSource | None:
    if options.kafka:
        settings = {
            "maxOffsetsPerTrigger": str(options.messages_per_batch),
            **dict(options.kafka_option),
        }
        return KafkaTopic(
            options.kafka,
            options.topic,
            options.starting_offsets,
            options.ending_offsets,
            settings,
        )
    return options.messages and MessageFolder(options.messages, options.files_per_batch)


def _get_database(spark: SparkSession, options: Options) -> Database:
    database = Database.from_environment(spark, **dict(options.jdbc_option))
    if not database:
        raise ValueError(
            "set JDBC_URL, and JDBC_USER and JDBC_PASSWORD if the database needs them"
        )
    return replace(database, connections=options.connections)


def _land(spark: SparkSession, options: Options) -> None:
    """Ingest a delivery of raw rides into a data lake partitioned by ride date."""
    lake_table = LakeTable(spark, options.lake, RIDES, "start_time", "ride_date")
    lake_table.land(read_table(spark, RIDES, options.rides), options.delivery)


def _stage(spark: SparkSession, options: Options) -> DataFrame:
    """Load the typed staging tables and reconcile row counts with the raw data."""
    return load_staging(
        _read_raw_data(spark, options), Warehouse(spark, options.warehouse)
    )


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Run a full refresh of users, vehicles, rides and payments, and apply the latest route snapshot."""
    return load_warehouse(
        _read_raw_data(spark, options),
        Warehouse(spark, options.warehouse),
        options.run_ts,
    )


def _backfill(spark: SparkSession, options: Options) -> DataFrame:
    """Build all dimensions and facts from the full raw history."""
    warehouse = Warehouse(spark, options.warehouse)
    backfill(_read_raw_data(spark, options), warehouse, options.run_ts)
    return table_counts(warehouse)


def _merge(spark: SparkSession, options: Options) -> DataFrame:
    """Merge the raw rows that arrived after --since into the dimensions, rides and payments."""
    warehouse = Warehouse(spark, options.warehouse)
    merge_incremental_batch(
        _read_raw_data(spark, options).arrived_after(options.since),
        warehouse,
        options.run_ts,
    )
    return table_counts(warehouse)


def _cycle(spark: SparkSession, options: Options) -> DataFrame:
    """Update all three fact tables, validate their keys, and publish the marts."""
    raw = RawData.from_folder(spark, options.source)
    warehouse = Warehouse(spark, options.warehouse)
    return run_cycle(raw, warehouse, options.marts, options.run_ts, options.since)


def _late_snapshot(spark: SparkSession, options: Options) -> DataFrame:
    """Backfill a late-arriving route snapshot into the history and update the facts' foreign keys."""
    warehouse = Warehouse(spark, options.warehouse)
    snapshots_df = Star(_read_raw_data(spark, options)).stg_routes
    return backfill_late_snapshot(
        warehouse, snapshots_df, options.snapshot_ts, options.run_ts
    )


def _movement(spark: SparkSession, options: Options) -> None:
    """Merge position messages from a directory or a Kafka offset range into the movement fact table."""
    load_movement(
        _get_message_source(options),
        Warehouse(spark, options.warehouse),
        options.run_ts,
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a stream until all available data is processed, or until stopped if --every is set."""
    sources = jobs.StreamSources(
        options.source, _get_message_source(options), options.files_per_batch
    )
    log.info(
        "%s",
        jobs.run(
            options.name, sources, Warehouse(spark, options.warehouse), options.every
        ),
    )


def _publish(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild the data marts from the warehouse and reconcile each with its fact table."""
    return publish_marts(_open_existing_warehouse(spark, options), options.marts)


def _refresh_revenue(spark: SparkSession, options: Options) -> DataFrame:
    """Refresh the revenue mart for dates whose rides have changed."""
    return refresh_daily_revenue(
        _open_existing_warehouse(spark, options), options.marts
    )


def _load_database(spark: SparkSession, options: Options) -> None:
    """Run the batch load directly into the database at JDBC_URL, extending its time and route dimensions."""
    load_database(
        _read_raw_data(spark, options),
        _get_database(spark, options),
        options.run_ts,
        options.all_snapshots,
    )


def _import_routes(spark: SparkSession, options: Options) -> None:
    """Initialize a warehouse from the route history in the database at JDBC_URL."""
    import_routes(_get_database(spark, options), Warehouse(spark, options.warehouse))


def _export(spark: SparkSession, options: Options) -> None:
    """Sync the star schema, or the marts if --marts is set, to the database at JDBC_URL."""
    if options.marts:
        export_tables(
            _get_database(spark, options), read_published_marts(spark, options.marts)
        )
    else:
        export_warehouse(
            _open_existing_warehouse(spark, options),
            _get_database(spark, options),
            options.rebuild,
        )


def _validate(spark: SparkSession, options: Options) -> None:
    """Validate the stored star schema's unique, not-null and foreign key constraints, and the route history."""
    warehouse = _open_existing_warehouse(spark, options)
    warehouse.validate()
    validate_route_history(warehouse.dim_route.read())


def _compact(spark: SparkSession, options: Options) -> None:
    """Merge streaming micro-batches into their tables, compact small directories, and list unused ones."""
    warehouse = _open_existing_warehouse(spark, options)
    for stream in jobs.STREAMS.values():
        stream.fold(warehouse)
    for table in {*warehouse.tables(), *map(warehouse.table, jobs.APPEND_ONLY_TABLES)}:
        compact(table)
        for folder in find_unused_folders(table):
            print(folder)


def _query(spark: SparkSession, options: Options) -> DataFrame | None:
    """Run a named query and either write the result to a new Parquet directory or show the first rows."""
    query = named_queries()[options.name]
    param_types = inspect.get_annotations(query)
    params = {
        name: _PARAMETER_PARSERS.get(param_types.get(name), str)(value)
        for name, value in options.set
    }
    result_df = query(spark, options.source, **params)
    return result_df.write.parquet(options.output) if options.output else result_df


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_raw_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="the folder of raw tables")
    source_group.add_argument(
        "--bucket", help="the bucket or folder of plain dumps, each in its usual place"
    )
    source_group.add_argument(
        "--dump",
        nargs=2,
        action="append",
        metavar=("TABLE", "PATH"),
        help="a plain Parquet dump of an operational table, without arrival times; once for each table",
    )


def _add_message_options(parser: argparse.ArgumentParser, required: bool) -> None:
    source_group = parser.add_mutually_exclusive_group(required=required)
    source_group.add_argument("--messages", help="a folder of saved position messages")
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="the bootstrap servers of the position topic"
    )
    parser.add_argument("--topic", default=KafkaTopic.name)
    parser.add_argument("--starting-offsets", default=KafkaTopic.starting_offsets)
    parser.add_argument("--ending-offsets", default=KafkaTopic.ending_offsets)
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    parser.add_argument(
        "--messages-per-batch",
        type=int,
        default=_MESSAGES_PER_BATCH,
        help="of a topic's stream",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="of a folder's stream",
    )


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="how many tasks may connect",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelane", description="A city-transport warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, run: Command) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
        )
        command.set_defaults(run=run)
        return command

    def add_warehouse_command(name: str, run: Command) -> argparse.ArgumentParser:
        command = add_command(name, run)
        command.add_argument(
            "--warehouse", required=True, help="the location of the stored tables"
        )
        return command

    def add_load_command(
        name: str, run: Command, factory: Callable = add_warehouse_command
    ) -> argparse.ArgumentParser:
        command = factory(name, run)
        command.add_argument(
            "--run-ts",
            type=run_instant,
            default=run_instant(),
            help="ISO time, default now",
        )
        return command

    land_parser = add_command("land", _land)
    land_parser.add_argument(
        "--rides", required=True, help="the delivery's Parquet file or folder"
    )
    land_parser.add_argument(
        "--delivery", required=True, help="its name; the same name again adds no rows"
    )
    land_parser.add_argument("--lake", required=True, help="the location of the lake")

    _add_raw_options(add_load_command("stage", _stage))
    _add_raw_options(add_load_command("load", _load))
    _add_raw_options(add_load_command("backfill", _backfill))
    _add_raw_options(merge_parser := add_load_command("merge", _merge))
    merge_parser.add_argument(
        "--since",
        type=utc_instant,
        required=True,
        help="the last arrival already loaded",
    )
    _add_raw_options(
        snapshot_parser := add_load_command("late-snapshot", _late_snapshot)
    )
    snapshot_parser.add_argument(
        "--snapshot-ts",
        type=utc_instant,
        required=True,
        help="when the snapshot was taken",
    )
    _add_message_options(add_load_command("movement", _movement), required=True)
    cycle_parser = add_load_command("cycle", _cycle)
    cycle_parser.add_argument(
        "--source", required=True, help="the folder of raw tables"
    )
    cycle_parser.add_argument(
        "--marts", required=True, help="the location of the marts"
    )
    cycle_parser.add_argument(
        "--since", type=utc_instant, help="the last arrival already loaded"
    )

    _add_message_options(
        stream_parser := add_warehouse_command("stream", _stream), required=False
    )
    stream_parser.add_argument("name", choices=jobs.STREAMS)
    stream_parser.add_argument(
        "--source", help="the folder of raw tables in which files arrive"
    )
    stream_parser.add_argument("--every", help="an interval such as '1 minute'")

    for name, run in (("publish", _publish), ("refresh-revenue", _refresh_revenue)):
        add_warehouse_command(name, run).add_argument(
            "--marts", required=True, help="the location of the marts"
        )
    export_parser = add_command("export", _export)
    source_group = export_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--warehouse", help="the location of the stored tables")
    source_group.add_argument("--marts", help="the location of the marts")
    export_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="replace the database's instants and routes too",
    )
    _add_raw_options(
        db_parser := add_load_command(
            "load-database", _load_database, factory=add_command
        )
    )
    db_parser.add_argument(
        "--all-snapshots",
        action="store_true",
        help="apply each route snapshot at its own time",
    )
    for subparser in (
        export_parser,
        db_parser,
        add_warehouse_command("import-routes", _import_routes),
    ):
        _add_database_options(subparser)
    add_warehouse_command("validate", _validate)
    add_warehouse_command("compact", _compact)

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--source",
        required=True,
        help="a folder of raw tables; for reports also a warehouse",
    )
    query_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a parameter of the query, such as target, cutoff, scored_from or minutes",
    )
    query_parser.add_argument("--output", help="a folder that doesn't exist yet")
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, creating a SparkSession if none is provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:30}{_get_docstring_summary(query)}"
                for name, query in sorted(named_queries().items())
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = options.run(
            spark or build_session(f"farelane {options.command}"), options
        )
        if result_df is not None:
            result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0
