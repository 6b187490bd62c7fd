"""Rider analytics on a stored warehouse or a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from farelane.plans.riders import activity, journeys
from farelane.plans.star import open_star_schema
from farelane.plans.warehouse import Warehouse


def rider_journeys(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each user's consecutive rides into end-to-end journeys."""
    return journeys.build_journeys(open_star_schema(spark, source).rides)


def route_transfer_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return transfer counts and mean wait times for each pair of routes."""
    return journeys.build_transfer_matrix(open_star_schema(spark, source).rides)


def route_transfer_rank(spark: SparkSession, source: str) -> DataFrame:
    """Score each route's importance as a transfer hub using PageRank."""
    return journeys.rank_transfer_hubs(route_transfer_matrix(spark, source))


def route_transfer_components(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of the route transfer graph."""
    star = open_star_schema(spark, source)
    return journeys.find_transfer_components(
        journeys.build_transfer_matrix(star.rides), star.dim_route
    )


def signup_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention by week for each weekly sign-up cohort."""
    star = open_star_schema(spark, source)
    return activity.cohort_retention(star.rides, star.dim_user)


def rolling_active_riders(spark: SparkSession, source: str) -> DataFrame:
    """Count daily, weekly and monthly active riders for every day with a ride."""
    return activity.rolling_active_riders(open_star_schema(spark, source).rides)


def approx_distinct_riders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches of each route's daily riders and use them to estimate monthly riders."""
    sketch_table = Warehouse(spark, target).table(activity.DAILY_RIDER_SKETCHES)
    sketch_table.replace(
        activity.daily_rider_sketches(open_star_schema(spark, source).rides)
    )
    return activity.estimate_monthly_riders(sketch_table.read())
