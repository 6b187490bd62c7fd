"""Demand marts: ridership and ride duration by route, time and city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    grouping_id,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from farelane.functions.columns import zero_if_null
from farelane.functions.numbers import sum_money, safe_divide
from farelane.functions.timestamps import (
    day_of,
    is_peak,
    is_weekend,
    descending_time_key,
    week_start,
)
from farelane.operators.joins import lookup_join, union_all
from farelane.operators.medians import summarize_with_median
from farelane.plans.dimensions.routes import get_current_routes
from farelane.sources.scratch import materialize

_CALENDAR_COLUMNS = ("year", "month", "day", "hour")
# Accuracy for percentile_approx: the relative rank error within a group is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def ride_count() -> Column:
    return count("*").alias("rides")


def rider_count() -> Column:
    return count_distinct("user_id_nk").alias("riders")


def revenue() -> Column:
    """Sum the fares charged. See the payment marts for the amounts actually collected."""
    return sum_money("fare_amount").alias("revenue")


def route_popularity(fact_ride: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Return rides, riders, ride share and popularity rank for every route. Ties share a rank."""
    route_counts = fact_ride.groupBy("route_id_nk").agg(ride_count(), rider_count())
    routes = materialize(
        get_current_routes(dim_route)
        .join(route_counts, "route_id_nk", "left")
        .select(
            "route_id_nk",
            "route_number",
            "vehicle_type",
            zero_if_null("rides"),
            zero_if_null("riders"),
        )
    )
    # The unpartitioned window sorts only distinct ride counts: at most sqrt(2N) + 1 rows for N rides.
    preceding_window = Window.orderBy(desc("rides")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total_rides = F.sum(col("rides") * col("count")).over(Window.partitionBy())
    ranks = (
        routes.groupBy("rides")
        .count()
        .select(
            "rides",
            safe_divide("rides", total_rides).alias("ride_share"),
            (coalesce(F.sum("count").over(preceding_window), lit(0)) + 1).alias(
                "popularity_rank"
            ),
        )
    )
    return lookup_join(routes, ranks, ["rides"], "inner")


def top_routes_by_week(fact_ride: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` routes by ride count. Spark applies the limit per task before the window shuffle."""
    weekly = fact_ride.groupBy(
        week_start("start_ts").alias("week_start"), "route_id_nk"
    )
    rank = row_number().over(
        Window.partitionBy("week_start").orderBy(desc("rides"), "route_id_nk")
    )
    return (
        weekly.agg(ride_count(), revenue())
        .select("week_start", rank.alias("place"), "route_id_nk", "rides", "revenue")
        .filter(col("place") <= top_n)
    )


def ride_durations(fact_ride: DataFrame) -> DataFrame:
    """Compute duration statistics for each route's completed rides, including outliers."""
    return summarize_with_median(
        fact_ride, ["route_id_nk"], "ride_duration_sec"
    ).selectExpr(
        "route_id_nk",
        "count AS completed_rides",
        "mean AS avg_duration_sec",
        "min AS min_duration_sec",
        "max AS max_duration_sec",
        "median AS median_duration_sec",
    )


def duration_quantiles(fact_ride: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 ride durations per route, for weekdays and weekends."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "ride_duration_sec", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        fact_ride.filter("ride_duration_sec IS NOT NULL")
        .groupBy("route_id_nk", is_weekend("start_ts").alias("is_weekend"))
        .agg(
            count("*").alias("completed_rides"),
            *(
                quantiles[i].alias(f"p{percentile}_sec")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def ride_completion(fact_ride: DataFrame) -> DataFrame:
    """Return each route's ride completion rate and the start time of its oldest open ride."""
    completed_count = count_if("is_completed")
    return fact_ride.groupBy("route_id_nk").agg(
        ride_count(),
        completed_count.alias("completed_rides"),
        safe_divide(completed_count, count("*")).alias("completion_rate"),
        F.min(when(~col("is_completed"), col("start_ts"))).alias("oldest_open_start"),
    )


def peak_and_off_peak(fact_ride: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Aggregate peak and off-peak demand by the route's vehicle type at the time of the ride."""
    return (
        lookup_join(
            fact_ride,
            dim_route.select("route_sk", "vehicle_type"),
            ["route_sk"],
            "inner",
        )
        .groupBy("vehicle_type", is_peak("start_ts").alias("is_peak"))
        .agg(
            ride_count(),
            rider_count(),
            revenue(),
            avg("ride_duration_sec").alias("avg_duration_sec"),
        )
    )


def time_rollup(fact_ride: DataFrame) -> DataFrame:
    """Roll up rides, exact distinct riders and revenue by hour, day, month and year, with a grand total."""
    rides = fact_ride.selectExpr(
        *(f"{p}(start_ts) AS {p}" for p in _CALENDAR_COLUMNS),
        "user_id_nk",
        "fare_amount",
    )
    # Rollup omits the grand total on empty input. An all-null row forces it without affecting any metric.
    padded = union_all(
        rides, fact_ride.sparkSession.sql("SELECT CAST(NULL AS int) AS year")
    )
    levels_rolled_up = bit_count(grouping_id())
    grain = get(lit([*reversed(_CALENDAR_COLUMNS), "total"]), levels_rolled_up)
    return (
        padded.rollup(*_CALENDAR_COLUMNS)
        .agg(
            grain.alias("grain"),
            count("user_id_nk").alias("rides"),
            rider_count(),
            revenue(),
        )
        .filter("rides > 0 OR grain = 'total'")
        .select("grain", *_CALENDAR_COLUMNS, "rides", "riders", "revenue")
    )


def demand_by_city(fact_ride: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Aggregate users, riders, rides and revenue by the user's current city."""
    per_user = fact_ride.groupBy("user_id_nk").agg(ride_count(), revenue())
    return (
        dim_user.join(per_user, "user_id_nk", "left")
        .groupBy("city")
        .agg(
            count("*").alias("registered_users"),
            count("rides").alias("riders"),
            F.sum(zero_if_null("rides")).alias("rides"),
            sum_money("revenue").alias("revenue"),
        )
    )


def peak_onboard(fact_ride: DataFrame) -> DataFrame:
    """Return peak concurrent riders and the time of the peak per route and day, for capacity planning.

    A ride is active from start to end, with no cap on duration. Rides whose end is missing or not after
    their start count towards the day's ``rides`` and ``unplaced_rides``, but not towards any peak.

    A sweep line avoids a self-join. Boardings and alightings are netted per second, so the running sum
    covers at most 86,400 rows per route and day, and only each day's net change is carried forward.
    """
    events = fact_ride.withColumn(
        "placed", expr("if(end_ts > start_ts, 1, 0)")
    ).selectExpr(
        "route_id_nk",
        "stack(2, start_ts, placed, 1, end_ts, -placed, 0) AS (at, change, rides)",
    )
    group_keys = ("route_id_nk", "ride_date")
    peak = F.max(
        when(
            expr("rides > unplaced_rides"),
            struct("gained", descending_time_key("at"), "at"),
        )
    )
    daily_stats = (
        events.filter("rides > 0 OR change < 0")
        .groupBy("route_id_nk", day_of("at").alias("ride_date"), "at")
        .agg(
            *map(
                expr,
                (
                    "sum(change) AS net",
                    "sum(rides) AS rides",
                    "count_if(change = 0) AS unplaced_rides",
                ),
            )
        )
        .withColumn(
            "gained", F.sum("net").over(Window.partitionBy(*group_keys).orderBy("at"))
        )
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("rides", "unplaced_rides", "net")),
            peak.alias("peak"),
        )
    )
    carryover = F.sum("net").over(
        Window.partitionBy("route_id_nk").orderBy("ride_date")
    ) - col("net")
    return (
        daily_stats.withColumn("peak_onboard", carryover + col("peak.gained"))
        .filter("rides > 0")
        .selectExpr(
            *group_keys, "rides", "unplaced_rides", "peak_onboard", "peak.at AS peak_at"
        )
    )
