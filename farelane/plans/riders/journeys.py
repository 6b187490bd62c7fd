"""Sessionize each user's consecutive rides into journeys and analyse the route transfer graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)

from farelane.functions.numbers import sum_money
from farelane.functions.timestamps import MINUTE
from farelane.operators.graph import connected_components, page_rank
from farelane.operators.joins import lookup_join
from farelane.operators.ordered import OrderedGroups
from farelane.plans.dimensions.routes import get_current_routes

# Maximum gap between the end of one ride and the start of the next within the same journey.
MAX_WAIT_SECONDS = 30 * MINUTE

_RIDE_ORDER = ("start_ts", "ride_id_nk")


def _with_previous_ride(fact_ride: DataFrame, *extra_columns: str) -> OrderedGroups:
    rides = fact_ride.select(
        "user_id_nk", *_RIDE_ORDER, "end_ts", "route_id_nk", *extra_columns
    )
    return OrderedGroups.of(rides, ["user_id_nk"], _RIDE_ORDER).with_previous(
        "previous", ["end_ts", "route_id_nk"]
    )


def _wait_seconds() -> Column:
    return (col("start_ts") - col("previous.end_ts")).cast("bigint")


def _is_transfer() -> Column:
    return coalesce(_wait_seconds().between(0, MAX_WAIT_SECONDS), lit(False))


def build_journeys(fact_ride: DataFrame) -> DataFrame:
    """Return one row per journey of one or more legs. A ride with no end time is its journey's last leg."""
    journey_start = when(~_is_transfer(), struct(*_RIDE_ORDER, "route_id_nk"))
    legs = (
        _with_previous_ride(fact_ride, "fare_amount")
        .with_earlier_max("last_start", journey_start)
        .rows
    )
    return (
        legs.groupBy("user_id_nk", coalesce(journey_start, "last_start").alias("first"))
        .agg(
            F.max(struct(*_RIDE_ORDER, "end_ts", "route_id_nk")).alias("last"),
            count("*").alias("legs"),
            sum_money("fare_amount").alias("fare_total"),
        )
        .selectExpr(
            "first.ride_id_nk AS first_ride_id",
            "user_id_nk",
            "first.start_ts AS started_at",
            "last.end_ts AS ended_at",
            "legs",
            "first.route_id_nk AS first_route_id",
            "last.route_id_nk AS last_route_id",
            "fare_total",
        )
    )


def build_transfer_matrix(fact_ride: DataFrame) -> DataFrame:
    """Compute transfer count, distinct riders and mean wait for each ordered pair of different routes."""
    return (
        _with_previous_ride(fact_ride)
        .rows.filter(
            _is_transfer() & (col("route_id_nk") != col("previous.route_id_nk"))
        )
        .groupBy(
            expr("previous.route_id_nk AS from_route_id"),
            expr("route_id_nk AS to_route_id"),
        )
        .agg(
            count("*").alias("transfers"),
            count_distinct("user_id_nk").alias("riders"),
            avg(_wait_seconds()).alias("avg_wait_sec"),
        )
    )


def _to_edges(transfers: DataFrame) -> DataFrame:
    return transfers.selectExpr(
        "from_route_id AS source", "to_route_id AS target", "transfers AS weight"
    )


def rank_transfer_hubs(transfers: DataFrame) -> DataFrame:
    """Compute the PageRank of each route in the transfer matrix to identify transfer hubs."""
    return page_rank(_to_edges(transfers)).selectExpr(
        "node AS route_id_nk",
        "score",
        "weight_in AS transfers_in",
        "weight_out AS transfers_out",
    )


def find_transfer_components(transfers: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Return each route's connected component in the transfer graph, labelled by its smallest route ID."""
    components = connected_components(_to_edges(transfers))
    components_with_size = lookup_join(
        components, components.groupBy("component").count(), ["component"], "inner"
    )
    return (
        get_current_routes(dim_route)
        .join(components_with_size, col("route_id_nk") == col("node"), "left")
        .selectExpr(
            "route_id_nk",
            "coalesce(component, route_id_nk) AS network_id",
            "coalesce(count, 1) AS network_routes",
        )
    )
