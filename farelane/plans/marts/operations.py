"""Fleet operations marts. Averages across time windows are weighted by each window's event count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, hour, when

from farelane.functions.numbers import (
    correlation,
    sum_money,
    safe_divide,
    weighted_mean,
)
from farelane.operators.joins import lookup_join
from farelane.operators.medians import summarize_with_median
from farelane.plans.dimensions.routes import get_current_routes
from farelane.plans.marts.demand import ride_count
from farelane.plans.marts.payments import payments_per_ride
from farelane.sources.scratch import materialize


def _mean_speed() -> Column:
    return weighted_mean("avg_speed_kmh", "events_count").alias("avg_speed_kmh")


def speed_by_route_and_hour(fact_movement: DataFrame) -> DataFrame:
    """Compute average and maximum speed by route and hour of day."""
    return fact_movement.groupBy("route_id_nk", hour("window_start").alias("hour")).agg(
        count("*").alias("window_count"),
        F.sum("events_count").alias("events_count"),
        _mean_speed(),
        F.max("max_speed_kmh").alias("max_speed_kmh"),
    )


def vehicle_load(fact_movement: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Compute daily load factors per vehicle. Load metrics are null unless capacity is positive."""
    valid_capacity = when(col("capacity") > 0, col("capacity"))
    avg_passengers = weighted_mean("avg_passengers_estimated", "events_count")
    overloaded_count = count_if(col("avg_passengers_estimated") > col("capacity"))
    return (
        lookup_join(
            fact_movement, dim_vehicle.select("vehicle_sk", "capacity"), ["vehicle_sk"]
        )
        .groupBy("vehicle_id_nk", "service_date", "capacity")
        .agg(
            F.sum("events_count").alias("events_count"),
            avg_passengers.alias("avg_passengers"),
            safe_divide(avg_passengers, valid_capacity).alias("load_factor"),
            safe_divide(F.max("avg_passengers_estimated"), valid_capacity).alias(
                "peak_load_factor"
            ),
            when(valid_capacity.isNotNull(), overloaded_count).alias(
                "overloaded_windows"
            ),
        )
    )


def delay_speed_correlation(
    fact_ride: DataFrame, fact_movement: DataFrame, dim_route: DataFrame
) -> DataFrame:
    """Correlate average ride delay with speed across (route, hour of day) groups, per vehicle type.

    No timetable is available, so delay is the ride's duration minus the median duration of its route.
    """
    duration_counts = materialize(
        fact_ride.filter("ride_duration_sec IS NOT NULL")
        .groupBy("route_id_nk", hour("start_ts").alias("hour"), "ride_duration_sec")
        .count()
    )
    medians = summarize_with_median(
        duration_counts, ["route_id_nk"], "ride_duration_sec", times="count"
    )
    hourly_totals = duration_counts.groupBy("route_id_nk", "hour").agg(
        F.sum("count").alias("rides"), expr("sum(ride_duration_sec * count) AS seconds")
    )
    route_hour_stats = (
        hourly_totals.join(
            speed_by_route_and_hour(fact_movement), ["route_id_nk", "hour"]
        )
        .filter("avg_speed_kmh IS NOT NULL")
        .join(medians.select("route_id_nk", "median"), "route_id_nk")
        .join(get_current_routes(dim_route), "route_id_nk")
        .withColumn("delay", expr("(seconds - median * rides) / rides"))
    )
    return route_hour_stats.groupBy("vehicle_type").agg(
        count("*").alias("cells"),
        F.sum("rides").alias("rides"),
        correlation("delay", "avg_speed_kmh").alias("delay_speed_corr"),
    )


def route_scorecard(
    fact_ride: DataFrame, fact_payment: DataFrame, fact_movement: DataFrame
) -> DataFrame:
    """Combine demand, collected payments and vehicle movement metrics by route and day."""
    demand = (
        fact_ride.join(payments_per_ride(fact_payment), "ride_id_nk", "left")
        .groupBy("route_id_nk", col("ride_date").alias("service_date"))
        .agg(
            ride_count(),
            sum_money("fare_amount").alias("fares_total"),
            sum_money("paid_amount").alias("collected_total"),
        )
    )
    movement = fact_movement.groupBy("route_id_nk", "service_date").agg(
        count_distinct("vehicle_id_nk").alias("tracked_vehicles"), _mean_speed()
    )
    scorecard = demand.join(movement, ["route_id_nk", "service_date"], "full")
    return scorecard.fillna(0, ["rides", "tracked_vehicles"])
