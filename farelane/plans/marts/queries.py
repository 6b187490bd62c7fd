"""Mart queries over a stored warehouse or a directory of raw tables.

Queries that take a ``target`` first load a warehouse there, so their source must be raw tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelane.plans.defaults import CUTOFF
from farelane.plans.loads.backfill import backfill
from farelane.plans.loads.incremental import update_dimensions, upsert_rides
from farelane.plans.marts import demand, operations, payments, revenue
from farelane.plans.marts.publishing import publish_marts, refresh_daily_revenue
from farelane.plans.star import open_star_schema
from farelane.plans.warehouse import FACT_RIDE, FACTS, Warehouse
from farelane.sources.raw import RIDES, RawData


def mart_revenue_route_day(spark: SparkSession, source: str) -> DataFrame:
    """Return rides and revenue by route and day."""
    return revenue.revenue_by_route_and_day(open_star_schema(spark, source).rides)


def mart_revenue_per_ride(spark: SparkSession, source: str) -> DataFrame:
    """Return total and per-ride revenue for each route and tariff."""
    star = open_star_schema(spark, source)
    return revenue.revenue_by_tariff(star.rides, star.dim_route)


def mart_tariff_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each route's version history with the previous fare and the fare change."""
    return revenue.tariff_history(open_star_schema(spark, source).dim_route)


def tariff_change_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compare a route's rides and revenue in the week before and the week after each fare change."""
    star = open_star_schema(spark, source)
    return revenue.tariff_change_impact(star.rides, star.dim_route)


def fare_tariff_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find rides whose fare differs from the tariff in effect at their start time."""
    star = open_star_schema(spark, source)
    return revenue.find_fare_mismatches(star.rides, star.dim_route)


def mart_route_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Rank all routes by ride count, with their distinct riders and ride share."""
    star = open_star_schema(spark, source)
    return demand.route_popularity(star.rides, star.dim_route)


def mart_top_routes(spark: SparkSession, source: str, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` routes by ride count."""
    return demand.top_routes_by_week(open_star_schema(spark, source).rides, top_n)


def mart_ride_duration(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean, minimum, maximum and exact median duration of each route's completed rides."""
    return demand.ride_durations(open_star_schema(spark, source).rides)


def approx_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate p50, p90 and p99 ride durations per route, for weekdays and weekends."""
    return demand.duration_quantiles(open_star_schema(spark, source).rides)


def mart_ride_completion(spark: SparkSession, source: str) -> DataFrame:
    """Return the ride completion rate for each route."""
    return demand.ride_completion(open_star_schema(spark, source).rides)


def mart_peak_offpeak(spark: SparkSession, source: str) -> DataFrame:
    """Return peak and off-peak demand, revenue and ride duration by vehicle type."""
    star = open_star_schema(spark, source)
    return demand.peak_and_off_peak(star.rides, star.dim_route)


def mart_peak_onboard(spark: SparkSession, source: str) -> DataFrame:
    """Return peak concurrent riders and the time of the peak per route and day."""
    return demand.peak_onboard(open_star_schema(spark, source).rides)


def mart_time_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up rides, riders and revenue from hourly grain to a grand total."""
    return demand.time_rollup(open_star_schema(spark, source).rides)


def mart_city(spark: SparkSession, source: str) -> DataFrame:
    """Return users, riders, rides and revenue by the user's city."""
    star = open_star_schema(spark, source)
    return demand.demand_by_city(star.rides, star.dim_user)


def mart_user_activity(spark: SparkSession, source: str) -> DataFrame:
    """Summarize rides, favourite route, fares charged and amount paid per user."""
    star = open_star_schema(spark, source)
    return payments.user_activity(star.dim_user, star.rides, star.fact_payment)


def mart_payments_status_method(spark: SparkSession, source: str) -> DataFrame:
    """Return payment counts and amounts by method and status, with each method's success rate."""
    return payments.payments_by_method_and_status(
        open_star_schema(spark, source).fact_payment
    )


def ride_payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile rides with payments, with outcomes such as matched, unpaid, paid repeatedly or wrong amount."""
    star = open_star_schema(spark, source)
    return payments.reconcile_payments(star.rides, star.fact_payment)


def payment_retry_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of declined payments recovered by a retry and the amount lost, by payment method."""
    return payments.retry_recovery(open_star_schema(spark, source).fact_payment)


def mart_speed_route_hour(spark: SparkSession, source: str) -> DataFrame:
    """Return average speed by route and hour of day."""
    return operations.speed_by_route_and_hour(
        open_star_schema(spark, source).fact_movement
    )


def mart_vehicle_load(spark: SparkSession, source: str) -> DataFrame:
    """Return each vehicle's daily passenger load relative to its capacity."""
    star = open_star_schema(spark, source)
    return operations.vehicle_load(star.fact_movement, star.dim_vehicle)


def mart_delay_speed_corr(spark: SparkSession, source: str) -> DataFrame:
    """Return the correlation between ride delay and vehicle speed for each vehicle type."""
    star = open_star_schema(spark, source)
    return operations.delay_speed_correlation(
        star.rides, star.fact_movement, star.dim_route
    )


def route_day_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return demand, collected payments and vehicle movement metrics by route and day."""
    star = open_star_schema(spark, source)
    return operations.route_scorecard(star.rides, star.fact_payment, star.fact_movement)


def marts_publish(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store the star schema, publish six marts from it, and return their control totals."""
    warehouse = Warehouse(spark, target)
    backfill(RawData.from_folder(spark, source), warehouse, tables=FACTS)
    return publish_marts(warehouse, f"{warehouse.location}/marts")


def mart_revenue_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Build the daily revenue mart as of ``cutoff``, refresh it with later data, and return the restated figures."""
    raw = RawData.from_folder(spark, source)
    warehouse = Warehouse(spark, target)
    marts_location = f"{warehouse.location}/marts"
    backfill(raw.arrived_until(cutoff), warehouse, cutoff, [FACT_RIDE])
    refresh_daily_revenue(warehouse, marts_location)
    batch = raw.arrived_after(cutoff)
    update_dimensions(batch, warehouse)
    upsert_rides(warehouse, batch[RIDES])
    return refresh_daily_revenue(warehouse, marts_location)
