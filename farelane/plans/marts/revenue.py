"""Revenue and tariff marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when

from farelane.functions.columns import zero_if_null
from farelane.functions.numbers import MONEY_TOTAL, sum_money, safe_divide
from farelane.functions.timestamps import DAY, seconds
from farelane.operators.joins import lookup_join
from farelane.plans.dimensions.routes import with_previous_fare
from farelane.plans.marts.demand import revenue, ride_count


def revenue_by_route_and_day(fact_ride: DataFrame) -> DataFrame:
    """Aggregate rides and revenue by route and ride start date."""
    return fact_ride.groupBy("route_id_nk", "ride_date").agg(ride_count(), revenue())


def revenue_by_tariff(fact_ride: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Compute total revenue and revenue per priced ride by route version, including versions with no rides."""
    version_totals = fact_ride.groupBy("route_sk").agg(
        ride_count(), count("fare_amount").alias("priced_rides"), revenue()
    )
    return dim_route.join(version_totals, "route_sk", "left").select(
        "route_id_nk",
        "valid_from",
        "base_fare",
        zero_if_null("rides"),
        zero_if_null("priced_rides"),
        "revenue",
        safe_divide("revenue", "priced_rides").alias("revenue_per_ride"),
    )


def tariff_history(dim_route: DataFrame) -> DataFrame:
    """Return each route's version history with the previous fare and the fare change."""
    fare_change = (col("base_fare") - col("previous_fare")).cast(MONEY_TOTAL)
    return with_previous_fare(dim_route).select(
        "route_id_nk",
        "version_no",
        "route_number",
        "base_fare",
        "valid_from",
        "valid_to",
        "is_current",
        "previous_fare",
        fare_change.alias("fare_change"),
        safe_divide(fare_change, "previous_fare").alias("change_ratio"),
    )


def tariff_change_impact(
    fact_ride: DataFrame, dim_route: DataFrame, days: int = 7
) -> DataFrame:
    """Compare a route's rides and revenue over the given number of days before and after each fare change."""
    fare_changes = (
        with_previous_fare(dim_route)
        .filter("base_fare != previous_fare")
        .selectExpr(
            "route_id_nk",
            "valid_from AS changed_at",
            "previous_fare AS old_fare",
            "base_fare AS new_fare",
        )
    )
    start = col("start_ts")
    changed_at = col("changed_at")
    interval = seconds(days * DAY)
    in_range = (changed_at - interval <= start) & (start < changed_at + interval)
    periods = {"before": start < changed_at, "after": start >= changed_at}
    period_totals = (
        lookup_join(fact_ride, fare_changes, ["route_id_nk"], "inner", in_range)
        .groupBy("route_id_nk", "changed_at")
        .agg(
            *(
                count_if(in_period).alias(f"rides_{period}")
                for period, in_period in periods.items()
            ),
            *(
                sum_money(when(in_period, col("fare_amount"))).alias(
                    f"revenue_{period}"
                )
                for period, in_period in periods.items()
            ),
        )
    )
    comparison = fare_changes.join(period_totals, ["route_id_nk", "changed_at"], "left")
    return comparison.fillna(0, ["rides_before", "rides_after"])


def find_fare_mismatches(fact_ride: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Find rides whose fare differs from their tariff, and flag those charged the previous tariff."""
    tariffs = with_previous_fare(dim_route).select(
        "route_sk", "base_fare", "previous_fare"
    )
    return lookup_join(
        fact_ride, tariffs, ["route_sk"], "inner", expr("fare_amount != base_fare")
    ).selectExpr(
        "ride_id_nk",
        "route_id_nk",
        "start_ts",
        "fare_amount",
        "base_fare",
        f"CAST(fare_amount - base_fare AS {MONEY_TOTAL}) AS difference",
        "fare_amount <=> previous_fare AS charged_previous_tariff",
    )
