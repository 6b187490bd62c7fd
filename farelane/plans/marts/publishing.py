"""Publish marts from the stored star schema and incrementally refresh the daily revenue mart."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from farelane.operators.changes import compare_states
from farelane.operators.constraints import IntegrityError
from farelane.operators.joins import union_all
from farelane.plans.marts import demand, operations, payments, revenue
from farelane.plans.warehouse import (
    DIM_ROUTE,
    DIM_VEHICLE,
    FACT_PAYMENT,
    FACT_RIDE,
    FACT_VEHICLE_MOVEMENT,
    Warehouse,
)
from farelane.session import run_concurrently
from farelane.sources.basis import SourceLineage
from farelane.sources.tables import StoredTable, TableSpec

DAILY_REVENUE = TableSpec(
    "mart_revenue_route_day",
    "route_id_nk bigint, ride_date date, rides bigint, revenue decimal(20,2)",
    key=("route_id_nk", "ride_date"),
    partition_by="ride_date",
)


@dataclass(frozen=True)
class Mart:
    """Definition of a mart that ``build`` computes from ``inputs``. The first input is the fact table.

    The mart is published only if the sum of its ``control`` column equals the ``expected`` aggregate of the fact.
    """

    table: TableSpec
    build: Callable[..., DataFrame]
    inputs: tuple[TableSpec, ...]
    control: str
    expected: str


MARTS = (
    Mart(
        DAILY_REVENUE,
        revenue.revenue_by_route_and_day,
        (FACT_RIDE,),
        "rides",
        "count(*)",
    ),
    Mart(
        TableSpec(
            "mart_route_popularity",
            """route_id_nk bigint, route_number string, vehicle_type string, rides bigint,
               riders bigint, ride_share double, popularity_rank bigint""",
            key=("route_id_nk",),
        ),
        demand.route_popularity,
        (FACT_RIDE, DIM_ROUTE),
        control="rides",
        expected="count(*)",
    ),
    Mart(
        TableSpec(
            "mart_ride_duration",
            """route_id_nk bigint, completed_rides bigint, avg_duration_sec double,
               min_duration_sec int, max_duration_sec int, median_duration_sec double""",
            key=("route_id_nk",),
        ),
        demand.ride_durations,
        (FACT_RIDE,),
        control="completed_rides",
        expected="count(ride_duration_sec)",
    ),
    Mart(
        TableSpec(
            "mart_payments_status_method",
            """payment_method string, status string, payments bigint, amount_total decimal(20,2),
               method_success_share double""",
            key=("payment_method", "status"),
        ),
        payments.payments_by_method_and_status,
        (FACT_PAYMENT,),
        control="payments",
        expected="count(*)",
    ),
    Mart(
        TableSpec(
            "mart_speed_route_hour",
            """route_id_nk bigint, hour int, window_count bigint, events_count bigint,
               avg_speed_kmh double, max_speed_kmh decimal(6,2)""",
            key=("route_id_nk", "hour"),
        ),
        operations.speed_by_route_and_hour,
        (FACT_VEHICLE_MOVEMENT,),
        control="events_count",
        expected="sum(events_count)",
    ),
    Mart(
        TableSpec(
            "mart_vehicle_load",
            """vehicle_id_nk bigint, service_date date, capacity int, events_count bigint,
               avg_passengers double, load_factor double, peak_load_factor double,
               overloaded_windows bigint""",
            key=("vehicle_id_nk", "service_date"),
        ),
        operations.vehicle_load,
        (FACT_VEHICLE_MOVEMENT, DIM_VEHICLE),
        control="events_count",
        expected="sum(events_count)",
    ),
)


def _compute_control_totals(mart: Mart, df: DataFrame) -> DataFrame:
    return df.agg(
        lit(mart.table.name).alias("mart_name"),
        count("*").alias("row_count"),
        coalesce(F.sum(mart.control), lit(0)).alias("control_total"),
    )


def _compute_expected_totals(fact: DataFrame, marts: Sequence[Mart]) -> dict[Mart, int]:
    """Compute each mart's expected control total in a single scan of the fact table."""
    return dict(
        zip(
            marts,
            fact.selectExpr(
                *(f"coalesce({mart.expected}, 0)" for mart in marts)
            ).first(),
        )
    )


def publish_mart(
    mart: Mart,
    stored: dict[TableSpec, DataFrame],
    location: str,
    expected: int | None = None,
) -> DataFrame:
    """Overwrite a mart after validating its control total, and return the published table's totals.

    Pass ``expected`` if the control total has already been computed from the fact table.
    """
    fact, *dimensions = (stored[spec] for spec in mart.inputs)
    table = StoredTable(fact.sparkSession, location, mart.table)
    draft = table.draft(mart.build(fact, *dimensions))
    if expected is None:
        expected = _compute_expected_totals(fact, [mart])[mart]
    actual = _compute_control_totals(mart, draft.rows).first().control_total
    if actual != expected:
        raise IntegrityError(
            f"{mart.table.name} counts {actual} {mart.control}, its fact {expected}"
        )
    draft.replace()
    return _compute_control_totals(mart, table.read())


def publish_marts(warehouse: Warehouse, location: str) -> DataFrame:
    """Rebuild every mart in ``MARTS`` from the stored warehouse and return their control totals."""
    stored = {
        spec: warehouse.loaded(spec)
        for spec in {s for mart in MARTS for s in mart.inputs}
    }
    expected = {}
    for fact in {mart.inputs[0] for mart in MARTS}:
        expected |= _compute_expected_totals(
            stored[fact], [mart for mart in MARTS if mart.inputs[0] == fact]
        )
    jobs = [
        partial(publish_mart, mart, stored, location, expected[mart]) for mart in MARTS
    ]
    return union_all(*run_concurrently(warehouse.spark, *jobs))


def read_published_marts(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Return the marts published at ``location``, keyed by table name."""
    tables = [StoredTable(spark, location, mart.table) for mart in MARTS]
    return {table.spec.name: table.read() for table in tables if table.exists()}


def refresh_daily_revenue(warehouse: Warehouse, location: str) -> DataFrame:
    """Rebuild the revenue mart partitions whose rides have changed and return the restated figures.

    The mart tracks which ride fact directories it was built from, so a refresh is idempotent, catches up
    on any number of loads, and reads only the partitions those loads rewrote.
    """
    mart = StoredTable(warehouse.spark, location, DAILY_REVENUE)
    lineage = SourceLineage(mart, warehouse.fact_ride)
    changed_dates = lineage.changed_partitions()
    before = mart.read(changed_dates)
    if lineage.has_changed:
        mart.replace(
            revenue.revenue_by_route_and_day(
                warehouse.loaded(FACT_RIDE, changed_dates)
            ),
            partitions=changed_dates,
        )
        lineage.note()
    return (
        compare_states(
            before, mart.read(changed_dates), DAILY_REVENUE.key, ["rides", "revenue"]
        )
        .filter("merge_action != 'kept'")
        .selectExpr(
            *DAILY_REVENUE.key,
            "coalesce(old.rides, 0) AS old_rides",
            "old.revenue AS old_revenue",
            "coalesce(new.rides, 0) AS new_rides",
            "new.revenue AS new_revenue",
        )
    )
