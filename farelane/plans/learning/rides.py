"""Ride duration prediction and ridership forecasting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, dayofweek, explode, expr, lit

from farelane.functions.columns import zero_if_null
from farelane.functions.timestamps import HOUR, MINUTE, is_weekend
from farelane.plans.learning.factors import Effect, FactorModel
from farelane.plans.learning.features import with_time_of_day
from farelane.plans.learning.ratings import (
    evaluate_against_baseline,
    evaluate_against_median,
    report,
)
from farelane.plans.warehouse import Warehouse
from farelane.sources.scratch import materialize

RIDE_DURATION_MODEL = FactorModel(
    "ride_duration",
    [
        Effect(("is_weekend", "is_rush_hour"), credibility=10),
        Effect(("route_id_nk",), credibility=1),
        Effect(("is_weekend", "hour"), credibility=20),
    ],
    default_rate=20 * MINUTE,
)
# Durations outside this range are forgotten check-outs and clock errors, not travel times.
VALID_DURATION_RANGE = (MINUTE, 3 * HOUR)

RIDERSHIP_MODEL = FactorModel(
    "ridership",
    [
        Effect(("is_weekend",), credibility=1),
        Effect(("route_id_nk",), credibility=0.2),
        Effect(("weekday",), credibility=100),
    ],
    default_rate=0.0,
)
# Half-life of the exponential decay used to weight historical days in the forecast.
HALF_LIFE_DAYS = 56
_ROUTE_DAY_KEY = ["route_id_nk", "ride_date"]


def predict_durations(
    warehouse: Warehouse, fact_ride: DataFrame, scored_from: date
) -> DataFrame:
    """Train a duration model by route and time of day on rides before ``scored_from``, and score the rest.

    The baseline always predicts the median duration of the training rides.
    """
    input_cols = ("ride_id_nk", "route_id_nk", "start_ts", "ride_date")
    rides_df = materialize(
        fact_ride.selectExpr(*input_cols, "ride_duration_sec AS actual")
    )
    rides_df = with_time_of_day(rides_df, "start_ts").withColumn("exposure", lit(1))
    is_scored = col("ride_date") >= scored_from
    is_valid_duration = col("actual").between(*VALID_DURATION_RANGE)

    train_df = rides_df.filter(~is_scored & is_valid_duration)
    RIDE_DURATION_MODEL.fit(warehouse, train_df.withColumnRenamed("actual", "target"))
    scored_df = RIDE_DURATION_MODEL.predict(warehouse, rides_df.filter(is_scored))
    report(
        warehouse,
        RIDE_DURATION_MODEL.name,
        evaluate_against_median(scored_df.filter(is_valid_duration), train_df),
    )
    return scored_df.selectExpr(
        "ride_id_nk",
        "actual AS actual_duration_sec",
        "predicted AS predicted_duration_sec",
    )


def _compute_weighted_weekday_totals(
    history_df: DataFrame, first_day: date
) -> DataFrame:
    """For each route and forecast day, compute the decay-weighted historical ride and day counts for that weekday.

    Days without rides have no input rows, so the day weights are summed in closed form as a geometric series.
    """

    def decay_weight(days_ago: Column) -> Column:
        return F.pow(0.5, days_ago / HALF_LIFE_DAYS)

    days_ago = datediff(lit(first_day), "ride_date")
    weighted_rides_df = history_df.groupBy(
        "route_id_nk", dayofweek("ride_date").alias("weekday")
    ).agg(F.sum(col("rides") * decay_weight(days_ago)).alias("target"))
    history_weeks = expr("datediff(ride_date, since) div 7")
    exposure = (
        decay_weight(days_ago + 7)
        * (1 - decay_weight(7 * history_weeks))
        / (1 - decay_weight(lit(7)))
    )
    return (
        history_df.groupBy("route_id_nk")
        .agg(F.min("ride_date").alias("since"))
        .withColumn(
            "ride_date",
            explode(
                lit([first_day + timedelta(day_offset) for day_offset in range(7)])
            ),
        )
        .withColumns(
            {"weekday": dayofweek("ride_date"), "is_weekend": is_weekend("ride_date")}
        )
        .join(weighted_rides_df, ["route_id_nk", "weekday"], "left")
        .withColumns(
            {
                "target": zero_if_null("target"),
                "exposure": exposure,
                "days": history_weeks,
            }
        )
    )


def forecast_ridership(
    warehouse: Warehouse, fact_ride: DataFrame, first_day: date
) -> DataFrame:
    """Forecast a week of daily rides for each route that has had a ride before ``first_day``.

    Recent days are weighted more heavily. After a route's first ride, days without rides count as zero.
    The baseline is a seasonal naive forecast that repeats the previous week.
    """
    daily_rides_df = materialize(
        fact_ride.groupBy(*_ROUTE_DAY_KEY).agg(count("*").alias("rides"))
    )
    weekday_totals_df = _compute_weighted_weekday_totals(
        daily_rides_df.filter(col("ride_date") < first_day), first_day
    )
    RIDERSHIP_MODEL.fit(
        warehouse, weekday_totals_df.filter("days > 0"), stands_for="days"
    )

    previous_week_df = daily_rides_df.selectExpr(
        "route_id_nk", "date_add(ride_date, 7) AS ride_date", "rides AS baseline"
    )
    forecast_input_df = (
        weekday_totals_df.withColumn("exposure", lit(1))
        .join(
            daily_rides_df.withColumnRenamed("rides", "actual"), _ROUTE_DAY_KEY, "left"
        )
        .join(previous_week_df, _ROUTE_DAY_KEY, "left")
        .fillna(0, ["actual", "baseline"])
    )
    scored_df = RIDERSHIP_MODEL.predict(warehouse, forecast_input_df)
    report(
        warehouse, RIDERSHIP_MODEL.name, evaluate_against_baseline(scored_df, power=2)
    )
    return scored_df.selectExpr(
        "route_id_nk",
        "ride_date AS forecast_date",
        "actual AS actual_rides",
        "baseline AS previous_week_rides",
        "predicted AS forecast_rides",
    )
