"""Models of expected vehicle speed and passenger load, and anomaly detection based on them."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    median,
    when,
)

from farelane.functions.numbers import safe_divide
from farelane.operators.joins import lookup_join
from farelane.operators.medians import summarize_with_median
from farelane.plans.learning.factors import Effect, FactorModel
from farelane.plans.learning.features import with_time_of_day
from farelane.plans.learning.ratings import evaluate_against_median, report
from farelane.plans.telemetry.fleet import MAX_SPEED_KMH
from farelane.plans.warehouse import Warehouse
from farelane.session import run_concurrently
from farelane.sources.scratch import materialize

# Windows from the same trip are correlated, so a level needs several trips for a reliable estimate.
_ROUTE_TIME_EFFECTS = [
    Effect(("is_weekend", "is_rush_hour"), credibility=5),
    Effect(("route_id_nk",), credibility=5),
    Effect(("is_weekend", "hour"), credibility=30),
]
VEHICLE_LOAD_MODEL = FactorModel("vehicle_load", _ROUTE_TIME_EFFECTS, default_rate=0.35)
# Expected values include each route's daily seasonality, such as congestion at 08:00 every morning.
_DAILY_PROFILE_EFFECTS = [
    *_ROUTE_TIME_EFFECTS,
    Effect(("route_id_nk", "is_weekend", "hour"), credibility=3),
]
EXPECTED_LOAD_MODEL = replace(
    VEHICLE_LOAD_MODEL, name="usual_load", effects=_DAILY_PROFILE_EFFECTS
)
EXPECTED_SPEED_MODEL = FactorModel(
    "usual_speed",
    [Effect(("vehicle_type",), credibility=5), *_DAILY_PROFILE_EFFECTS],
    default_rate=20.0,
)

# Load is modeled as a fraction of capacity. Capacities outside this range are imputed.
VALID_CAPACITY_RANGE = (1, 3_000)
# Passenger counts above this multiple of capacity are invalid.
MAX_LOAD_FACTOR = 3
# A window is anomalous if its absolute robust z-score exceeds this threshold.
ANOMALY_THRESHOLD = 3.5

_MAD_TO_SIGMA = 1.4826
_MIN_SIGMA = 0.05
_WINDOW_KEY = ("vehicle_id_nk", "route_id_nk", "window_start")


def _build_window_features(
    fact_movement: DataFrame,
    dim_vehicle: DataFrame,
    is_train: Column,
    *passthrough_cols: str,
) -> DataFrame:
    """Return windows with time-of-day features, vehicle capacity (``places``) and ``passthrough_cols``."""
    valid_capacity = when(
        col("capacity").between(*VALID_CAPACITY_RANGE), col("capacity")
    )
    windows_df = lookup_join(
        fact_movement,
        dim_vehicle.select("vehicle_sk", valid_capacity.alias("places")),
        ["vehicle_sk"],
    )
    projected_df = materialize(
        windows_df.select(
            *_WINDOW_KEY, "avg_passengers_estimated", "places", *passthrough_cols
        )
    )
    return with_time_of_day(
        materialize(_impute_capacity(projected_df, is_train)), "window_start"
    )


def _impute_capacity(windows_df: DataFrame, is_train: Column) -> DataFrame:
    """Impute missing capacity (``places``), using passenger readings from training windows only.

    Capacity is estimated as the vehicle's median load divided by the fleet's load factor. Vehicles that
    never carried passengers fall back to the route's average capacity, then to the fleet's.
    """
    load_col = "avg_passengers_estimated"
    train_df = windows_df.filter(is_train & (col(load_col) >= 0))
    fleet_load_factor = (
        train_df.filter(_is_valid_load())
        .agg(safe_divide(F.sum(load_col), F.sum("places")))
        .first()[0]
    )
    median_load_df = summarize_with_median(
        train_df.filter(f"places IS NULL AND {load_col} > 0"),
        ["vehicle_id_nk"],
        load_col,
    )
    imputed_df = lookup_join(
        windows_df, median_load_df.select("vehicle_id_nk", "median"), ["vehicle_id_nk"]
    ).withColumn(
        "places",
        coalesce(
            "places",
            col("median") / (fleet_load_factor or VEHICLE_LOAD_MODEL.default_rate),
        ),
    )
    route_capacity_df = materialize(
        imputed_df.groupBy("route_id_nk").agg(avg("places").alias("route_places"))
    )
    capacity = coalesce(
        "places",
        "route_places",
        route_capacity_df.agg(avg("route_places")).scalar(),
        lit(1.0),
    )
    return (
        lookup_join(imputed_df, route_capacity_df, ["route_id_nk"])
        .withColumn("places", capacity)
        .select(*windows_df.columns)
    )


def _is_valid_load() -> Column:
    return col("avg_passengers_estimated").between(0, MAX_LOAD_FACTOR * col("places"))


def _is_valid_speed() -> Column:
    return (col("avg_speed_kmh") >= 0) & (col("max_speed_kmh") <= MAX_SPEED_KMH)


def _build_load_training_set(windows_df: DataFrame) -> DataFrame:
    valid_df = windows_df.filter(_is_valid_load())
    return valid_df.selectExpr(
        "*", "avg_passengers_estimated AS target", "places AS exposure"
    )


def predict_loads(
    warehouse: Warehouse,
    fact_movement: DataFrame,
    dim_vehicle: DataFrame,
    scored_from: date,
) -> DataFrame:
    """Train a load model by route and time of day on windows before ``scored_from``, and score the rest.

    The baseline always predicts the median passenger count of the training windows.
    """
    labeled_df = fact_movement.filter("avg_passengers_estimated IS NOT NULL")
    is_scored = col("service_date") >= scored_from
    windows_df = _build_window_features(
        labeled_df, dim_vehicle, ~is_scored, "service_date"
    )
    windows_df = windows_df.withColumn("actual", col("avg_passengers_estimated"))

    train_df = windows_df.filter(~is_scored)
    VEHICLE_LOAD_MODEL.fit(warehouse, _build_load_training_set(train_df))
    scored_df = VEHICLE_LOAD_MODEL.predict(
        warehouse, windows_df.filter(is_scored).withColumnRenamed("places", "exposure")
    )
    report(
        warehouse, VEHICLE_LOAD_MODEL.name, evaluate_against_median(scored_df, train_df)
    )
    return scored_df.selectExpr(
        *_WINDOW_KEY, "actual AS actual_passengers", "predicted AS predicted_passengers"
    )


def _with_expected_value(
    warehouse: Warehouse, model: FactorModel, windows_df: DataFrame, exposure: Column
) -> DataFrame:
    scored_df = model.predict(warehouse, windows_df.withColumn("exposure", exposure))
    return scored_df.withColumnRenamed("predicted", model.name)


def _scaled_residual(actual_col: str, expected_col: str) -> Column:
    """Return the residual on a log scale, so its variance doesn't grow with a route's speed or load."""
    return log1p(greatest(col(actual_col).cast("double"), col(actual_col) * 0)) - log1p(
        expected_col
    )


def _sigma(residual_col: str) -> Column:
    """Estimate a robust standard deviation from the MAD. Rounding limits the distinct values the median counts."""
    return greatest(
        _MAD_TO_SIGMA * median(F.round(F.abs(residual_col), 2)), lit(_MIN_SIGMA)
    )


def flag_anomalies(
    warehouse: Warehouse,
    fact_movement: DataFrame,
    dim_vehicle: DataFrame,
    dim_route: DataFrame,
) -> DataFrame:
    """Return every window with the expected speed and load for its route and time, and any ``anomaly`` label.

    Scores are robust z-scores, negative below the expected value. Invalid readings are labeled
    'speed_sensor' or 'passenger_sensor' and excluded from training. The other labels are 'standstill'
    (such as a breakdown), 'too_slow', 'too_fast', 'too_full' and 'too_empty'.
    """
    movement_df = lookup_join(
        fact_movement, dim_route.select("route_sk", "vehicle_type"), ["route_sk"]
    )
    passthrough_cols = (
        "vehicle_type",
        "events_count",
        "avg_speed_kmh",
        "max_speed_kmh",
    )
    windows_df = _build_window_features(
        movement_df, dim_vehicle, lit(True), *passthrough_cols
    )
    speed_train_df = windows_df.filter(_is_valid_speed()).selectExpr(
        "*", "avg_speed_kmh AS target", "1 AS exposure"
    )
    run_concurrently(
        warehouse.spark,
        lambda: EXPECTED_SPEED_MODEL.fit(warehouse, speed_train_df),
        lambda: EXPECTED_LOAD_MODEL.fit(
            warehouse, _build_load_training_set(windows_df)
        ),
    )
    windows_df = _with_expected_value(
        warehouse, EXPECTED_SPEED_MODEL, windows_df, lit(1)
    )
    windows_df = _with_expected_value(
        warehouse, EXPECTED_LOAD_MODEL, windows_df, col("places")
    )

    # Averages over fewer events have higher variance, so sigma is estimated per event-count bucket.
    residuals = {
        "speed": _scaled_residual("avg_speed_kmh", "usual_speed"),
        "load": _scaled_residual("avg_passengers_estimated", "usual_load"),
    }
    windows_df = materialize(
        windows_df.withColumns({**residuals, "size": floor(log2("events_count"))})
    )
    sigmas_df = windows_df.groupBy("size").agg(
        *(_sigma(name).alias(f"{name}_sigma") for name in residuals)
    )
    scored_df = lookup_join(windows_df, sigmas_df, ["size"]).selectExpr(
        "*", *(f"{name} / {name}_sigma AS {name}_score" for name in residuals)
    )
    speed_score = col("speed_score")
    load_score = col("load_score")
    anomaly = (
        when(~_is_valid_speed(), "speed_sensor")
        .when(~_is_valid_load(), "passenger_sensor")
        .when(
            (speed_score < -ANOMALY_THRESHOLD) & (col("max_speed_kmh") == 0),
            "standstill",
        )
        .when(speed_score < -ANOMALY_THRESHOLD, "too_slow")
        .when(speed_score > ANOMALY_THRESHOLD, "too_fast")
        .when(load_score > ANOMALY_THRESHOLD, "too_full")
        .when(load_score < -ANOMALY_THRESHOLD, "too_empty")
    )
    return scored_df.select(
        *_WINDOW_KEY,
        "events_count",
        "avg_speed_kmh",
        col("usual_speed").alias("usual_speed_kmh"),
        "speed_score",
        "avg_passengers_estimated",
        col("usual_load").alias("usual_passengers"),
        "load_score",
        anomaly.isNotNull().alias("is_anomaly"),
        anomaly.alias("anomaly"),
    )
