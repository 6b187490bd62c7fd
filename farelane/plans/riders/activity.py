"""Active rider and retention metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    row_number,
    trunc,
)

from farelane.functions.numbers import safe_divide
from farelane.functions.timestamps import week_start
from farelane.sources.tables import TableSpec

ACTIVITY_PERIODS = (1, 7, 28)

DAILY_RIDER_SKETCHES = TableSpec(
    "daily_rider_sketches",
    "route_id_nk bigint, ride_date date, rides bigint, riders binary",
    key=("route_id_nk", "ride_date"),
)
# A sketch has 2**13 registers: at most 8 KB, for a standard error of about 1.2%.
_SKETCH_BITS = 13


def cohort_retention(fact_ride: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that is active in each week from sign-up onward."""
    user_cohorts = dim_user.filter("created_at IS NOT NULL").select(
        "user_id_nk", week_start("created_at").alias("cohort_week")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        count("*").alias("cohort_users")
    )
    active_weeks = fact_ride.select(
        "user_id_nk", week_start("start_ts").alias("week")
    ).distinct()
    return (
        active_weeks.join(user_cohorts, "user_id_nk")
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week",
            expr("int(datediff(week, cohort_week) div 7) AS weeks_since_signup"),
        )
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .select(
            "cohort_week",
            "weeks_since_signup",
            "cohort_users",
            "active_users",
            safe_divide("active_users", "cohort_users").alias("retention"),
        )
    )


def rolling_active_riders(fact_ride: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active riders, and new riders, for every day with a ride.

    Whether a rider is active on a date depends only on their most recent ride date. Riders are therefore
    pre-aggregated by ride date and gap to the next one, and only that small result is exploded by day.
    """
    max_period_days = max(ACTIVITY_PERIODS)
    user_window = Window.partitionBy("user_id_nk").orderBy("ride_date")
    gap_days = least(
        datediff(lead("ride_date").over(user_window), "ride_date"), lit(max_period_days)
    )
    gap_counts = (
        fact_ride.select("user_id_nk", "ride_date")
        .distinct()
        .withColumns(
            {"pause": gap_days, "is_first": row_number().over(user_window) == 1}
        )
        .groupBy("ride_date", "pause")
        .agg(count("*").alias("riders"), count_if("is_first").alias("newcomers"))
    )
    return (
        gap_counts.withColumn("days_ago", explode(expr("sequence(0, pause - 1)")))
        .groupBy(date_add("ride_date", "days_ago").alias("ride_date"))
        .agg(
            *(
                expr(f"sum(riders) FILTER (WHERE days_ago < {n}) AS riders_{n}d")
                for n in ACTIVITY_PERIODS
            ),
            expr("sum(newcomers) FILTER (WHERE days_ago = 0) AS new_riders"),
        )
        .filter("riders_1d > 0")
    )


def daily_rider_sketches(fact_ride: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of riders per route and day. Unlike distinct counts, these are mergeable."""
    return fact_ride.groupBy("route_id_nk", "ride_date").agg(
        count("*").alias("rides"),
        hll_sketch_agg("user_id_nk", _SKETCH_BITS).alias("riders"),
    )


def estimate_monthly_riders(sketches: DataFrame) -> DataFrame:
    """Return rides and estimated riders by route and month. Rows with a null route are network totals."""
    return (
        sketches.withColumn("month_start", trunc("ride_date", "month"))
        .groupingSets(
            [["route_id_nk", "month_start"], ["month_start"]],
            "route_id_nk",
            "month_start",
        )
        .agg(
            F.sum("rides").alias("rides"),
            hll_sketch_estimate(hll_union_agg("riders")).alias("approx_riders"),
        )
    )
