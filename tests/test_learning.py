"""Tests that models beat their baselines on holdout data, avoid data leakage, and report accurate metrics."""

import math
import random
from datetime import date, datetime, timedelta
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import col, isnotnull, when

from farelane.plans.learning import queries
from farelane.plans.learning.factors import Effect, FactorModel
from farelane.plans.learning.movement import flag_anomalies, predict_loads
from farelane.plans.learning.payments import score_failure_risk
from farelane.plans.learning.ratings import read_model_metrics
from farelane.plans.learning.rides import forecast_ridership, predict_durations
from farelane.plans.learning.segments import (
    RIDER_SEGMENTS,
    SHARE_COLUMNS,
    segment_riders,
)
from farelane.plans.loads.backfill import backfill
from farelane.plans.star import Star, StoredStarSchema
from farelane.plans.warehouse import FACTS, Warehouse
from farelane.session import run_concurrently
from farelane.sources.raw import RawData
from tests.helpers import (
    assert_same_rows,
    at,
    query_reference_pandas,
    create_df,
    collect_to_pandas,
    create_raw_data,
    rows_of,
)

PREDICTIONS = {
    queries.learn_ride_duration: "predicted_duration_sec",
    queries.learn_ridership_forecast: "forecast_rides",
    queries.learn_payment_failure: "failure_probability",
    queries.learn_vehicle_load: "predicted_passengers",
    queries.learn_telemetry_anomalies: "usual_speed_kmh",
    queries.learn_rider_segments: "segment",
}


@pytest.fixture(scope="module")
def history(spark, sample_source, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("history")))
    backfill(RawData.from_folder(spark, sample_source), warehouse, tables=FACTS)
    return warehouse


@pytest.fixture
def learned(spark, history, warehouse):
    """Return a function that runs an ML query on the stored history and saves the model to the test's warehouse."""
    return lambda query: collect_to_pandas(
        query(spark, history.location, warehouse.location)
    )


def test_factor_model_recovers_factors_and_treats_unseen_levels_as_neutral(
    spark, warehouse
):
    model = FactorModel(
        "toy", [Effect(("route_id_nk",), 0), Effect(("hour",), 0)], default_rate=1
    )
    rates = {(1, 8): 10.0, (1, None): 30.0, (2, 8): 20.0, (2, None): 60.0}
    schema = "route_id_nk bigint, hour int, target double, exposure int"
    train_df = create_df(
        spark, schema, [(*level, 2 * rate, 2) for level, rate in rates.items()]
    )
    with pytest.raises(ValueError, match="not been trained"):
        model.predict(warehouse, train_df)

    model.fit(warehouse, train_df)
    expected = rates | {(3, 8): 15.0, (3, 9): 30.0}
    test_df = create_df(spark, schema, [(*level, None, 1) for level in expected])
    actual = rows_of(
        model.predict(Warehouse(spark, warehouse.location), test_df),
        *model.features,
        "predicted",
    )
    assert_same_rows(actual, [(*level, rate) for level, rate in expected.items()])


def rides(spark, rows: list[tuple]):
    """Create a ride fact DataFrame from (user ID, route ID, start time, duration) tuples."""
    rows_with_ids = [(str(i), *row) for i, row in enumerate(rows)]
    schema = (
        "ride_id_nk string, user_id_nk long, route_id_nk long, start_ts timestamp_ntz"
    )
    return create_df(
        spark, f"{schema}, ride_duration_sec int", rows_with_ids
    ).withColumn("ride_date", col("start_ts").cast("date"))


def test_duration_training_ignores_null_and_out_of_range_durations(spark, warehouse):
    durations = {(1, 8): 900, (1, 13): 600, (2, 8): 2700, (2, 13): 1800}
    train = [
        (1, route, datetime(2025, 1, 6, hour), seconds)
        for (route, hour), seconds in durations.items()
    ] * 200
    invalid = [
        (1, 1, at("2025-01-06 13:00"), seconds)
        for seconds in (None, -600, 0, 2**31 - 1)
    ] * 50
    holdout = [
        (1, route, datetime(2025, 1, 13, hour), seconds)
        for (route, hour), seconds in durations.items()
    ]
    unseen = (1, 2**40, at("2025-01-19 03:00"), None)

    scored_df = predict_durations(
        warehouse, rides(spark, [*train, *invalid, *holdout, unseen]), date(2025, 1, 13)
    )
    predicted = dict(
        rows_of(scored_df, "actual_duration_sec", "predicted_duration_sec")
    )
    assert predicted == pytest.approx(
        {None: 1500, **{seconds: seconds for seconds in durations.values()}}, rel=0.02
    )


def test_forecast_zero_fills_missing_days_only_after_first_ride_on_route(
    spark, warehouse
):
    days = [at("2025-01-12 10:00") - timedelta(days_ago) for days_ago in range(28)]
    daily_rides = [(1, 1, day, None) for day in days] * 20
    alternate_day_rides = [(1, 2, day, None) for day in days[1::2]] * 20
    new_route_rides = [(1, 3, day, None) for day in days[:7]] * 20
    inactive_route_rides = [(1, 4, at("1970-01-01"), None)]

    history_df = rides(
        spark,
        daily_rides + alternate_day_rides + new_route_rides + inactive_route_rides,
    )
    by_route = forecast_ridership(warehouse, history_df, date(2025, 1, 13)).groupBy(
        "route_id_nk"
    )
    assert dict(rows_of(by_route.avg("forecast_rides"))) == pytest.approx(
        {1: 20, 2: 10, 3: 20, 4: 0}, abs=0.5
    )


def test_learns_failure_rate_per_payment_method_including_null(spark, warehouse):
    rates = {"card": 0.02, "wallet": 0.3, None: 0.6}
    train = [
        (
            f"{method}{n}",
            n % 7,
            method,
            "failed" if n < 1000 * rate else "success",
            at("2025-01-06"),
        )
        for method, rate in rates.items()
        for n in range(1000)
    ]
    unsettled = [
        (str(status), 1, "card", status, at("2025-01-13"))
        for status in ("pending", "FAILED", None)
    ]
    holdout = [
        (str(method), 2**40, method, "success", at("2025-01-13")) for method in rates
    ]
    schema = (
        "payment_id_nk string, user_id_nk long, payment_method string, status string"
    )
    payments_df = create_df(
        spark, f"{schema}, created_ts timestamp_ntz", train + unsettled + holdout
    )

    fact_df = payments_df.withColumn("payment_date", col("created_ts").cast("date"))
    scored_df = score_failure_risk(warehouse, fact_df, date(2025, 1, 13))
    risks = dict(rows_of(scored_df, "payment_id_nk", "failure_probability"))
    assert risks == pytest.approx(
        {str(method): rate for method, rate in rates.items()}, abs=0.02
    )


@pytest.mark.parametrize("kinds", [4, 2, 1])
def test_assigns_one_segment_per_distinct_rider_profile(spark, warehouse, kinds):
    ride_times = [
        at("2025-01-06 08:00"),
        at("2025-01-06 23:00"),
        at("2025-01-11 12:00"),
        at("2025-01-06 12:00"),
    ]
    regular_rides = [
        (user, 1, ride_times[user % kinds], None) for user in range(40)
    ] * 5
    occasional_rides = [(99, 1, ride_times[0], None)] * 4
    riders_df = segment_riders(
        warehouse, rides(spark, regular_rides + occasional_rides)
    )
    segments = rows_of(riders_df, "user_id_nk", "segment")
    assert len(segments) == 40
    assert len({(user % kinds, segment) for user, segment in segments}) == kinds
    assert len({segment for _, segment in segments}) == kinds


def test_duration_model_beats_median_baseline(learned, warehouse, sample_source):
    rides = query_reference_pandas(sample_source, "fact_ride")
    scored = learned(queries.learn_ride_duration)
    is_holdout = rides.start_ts >= "2025-01-13"
    assert sorted(scored.ride_id_nk) == sorted(rides[is_holdout].ride_id_nk)

    median = (
        rides[~is_holdout]
        .query("60 <= ride_duration_sec <= 10800")
        .ride_duration_sec.median()
    )
    eval_set = scored.query("60 <= actual_duration_sec <= 10800")
    mae = (eval_set.predicted_duration_sec - eval_set.actual_duration_sec).abs().mean()
    assert mae <= 0.75 * (median - eval_set.actual_duration_sec).abs().mean()
    assert read_model_metrics(warehouse, "ride_duration")["error"] == pytest.approx(mae)


def test_forecast_beats_seasonal_naive_baseline(learned, warehouse, sample_source):
    rides = query_reference_pandas(sample_source, "fact_ride")
    forecast = learned(queries.learn_ridership_forecast)
    daily_counts = (
        rides.groupby(["route_id_nk", rides.start_ts.dt.date]).size().to_dict()
    )
    assert (
        len(forecast) == 7 * rides[rides.start_ts < "2025-01-13"].route_id_nk.nunique()
    )
    for route, day, actual, previous_week, _ in forecast.itertuples(index=False):
        assert actual == daily_counts.get((route, day), 0)
        assert previous_week == daily_counts.get((route, day - timedelta(7)), 0)

    squared_error = ((forecast.forecast_rides - forecast.actual_rides) ** 2).sum()
    error_ratio = (
        squared_error
        / ((forecast.previous_week_rides - forecast.actual_rides) ** 2).sum()
    )
    assert error_ratio <= 0.9
    assert read_model_metrics(warehouse, "ridership")["error_ratio"] == pytest.approx(
        error_ratio
    )


def test_payment_failure_model_meets_auc_and_calibration_thresholds(learned, warehouse):
    scored = learned(queries.learn_payment_failure)
    positives, negatives = (
        scored[scored.is_failed == label].failure_probability.to_numpy()
        for label in (True, False)
    )
    auc = (positives[:, None] > negatives).mean() + (
        positives[:, None] == negatives
    ).mean() / 2
    bias = scored.failure_probability.mean() - scored.is_failed.mean()
    assert auc >= 0.65 and abs(bias) <= 0.04
    metrics = read_model_metrics(warehouse, "payment_failure")
    assert (metrics["roc_area"], metrics["mean_bias"]) == pytest.approx(
        (auc, bias), abs=1e-9
    )


def test_vehicle_load_model_beats_median_baseline(learned, warehouse, sample_source):
    windows = query_reference_pandas(sample_source, "fact_vehicle_movement").dropna(
        subset="avg_passengers_estimated"
    )
    scored = learned(queries.learn_vehicle_load)
    is_holdout = windows.window_start >= "2025-01-06"
    assert len(scored) == is_holdout.sum()

    median = windows[~is_holdout].avg_passengers_estimated.astype(float).median()
    actual = scored.actual_passengers.astype(float)
    mae = (scored.predicted_passengers - actual).abs().mean()
    assert mae <= 0.7 * (median - actual).abs().mean()
    assert read_model_metrics(warehouse, "vehicle_load")["error"] == pytest.approx(mae)


def test_segments_explain_most_variance_between_riders(learned, warehouse):
    riders = learned(queries.learn_rider_segments)
    shares = riders[list(SHARE_COLUMNS)]
    within_cluster_sse = (
        ((shares - shares.groupby(riders.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.45 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    assert riders.groupby(list(SHARE_COLUMNS)).segment.nunique().max() == 1
    segment_sizes = rows_of(warehouse.table(RIDER_SEGMENTS).read(), "segment", "riders")
    assert (
        dict(segment_sizes) == riders.segment.value_counts().to_dict()
        and len(segment_sizes) == 4
    )


def test_predictions_have_no_target_leakage(spark, history):
    star = StoredStarSchema(history)
    cutoff = date(2025, 1, 6)

    def score_loads(warehouse, windows_df, scored_from):
        return predict_loads(warehouse, windows_df, star.dim_vehicle, scored_from)

    def assert_no_leakage(predict, fact_df, date_col, key_cols, perturb):
        perturbed_df = fact_df.where(col(date_col) < cutoff).union(
            perturb(fact_df.where(col(date_col) >= cutoff))
        )
        original_scores, perturbed_scores = (
            predict(Warehouse(spark), df, cutoff) for df in (fact_df, perturbed_df)
        )
        assert_same_rows(
            *(
                rows_of(df, *key_cols, df.columns[-1])
                for df in (original_scores, perturbed_scores)
            )
        )

    def replace_non_null(column: str, value):
        return lambda df: df.withColumn(column, when(isnotnull(column), value))

    settled_df = star.fact_payment.where("status IN ('success', 'failed')")
    window_key = ["vehicle_id_nk", "route_id_nk", "window_start"]
    cases = [
        (
            predict_durations,
            star.rides,
            "ride_date",
            ["ride_id_nk"],
            replace_non_null("ride_duration_sec", 100),
        ),
        (
            forecast_ridership,
            star.rides,
            "ride_date",
            ["route_id_nk", "forecast_date"],
            lambda df: df.limit(0),
        ),
        (
            score_failure_risk,
            settled_df,
            "payment_date",
            ["payment_id_nk"],
            replace_non_null("status", "failed"),
        ),
        (
            score_loads,
            star.fact_movement,
            "service_date",
            window_key,
            replace_non_null("avg_passengers_estimated", 1),
        ),
    ]
    run_concurrently(spark, *(partial(assert_no_leakage, *case) for case in cases))


def test_flags_breakdowns_and_sensor_faults_as_anomalies(spark, warehouse):
    faults = {
        20: ("standstill", dict(speed_kmh=0.0)),
        40: ("speed_sensor", dict(speed_kmh=255.0)),
        60: ("passenger_sensor", dict(passengers_estimated=-1)),
        80: ("too_fast", dict(speed_kmh=90.0)),
        100: ("too_full", dict(passengers_estimated=150)),
    }
    rng = random.Random(1)
    start = at("2025-01-06 05:00")
    events = []
    for vehicle, minute in product(range(8), range(600)):
        event_time = start + timedelta(minutes=minute)
        readings = dict(
            speed_kmh=rng.uniform(20, 30), passengers_estimated=rng.randint(25, 35)
        )
        if vehicle == 0 and minute // 5 in faults:
            readings |= faults[minute // 5][1]
        id_fields = dict(
            event_id=f"{vehicle}/{minute}", vehicle_id=vehicle, route_number="7"
        )
        events.append(
            dict(**id_fields, event_time=event_time, received_at=event_time, **readings)
        )
    star = Star(
        create_raw_data(
            spark,
            vehicle_positions=events,
            raw_vehicles=[
                dict(vehicle_id=vehicle, capacity=80, landed_at=start)
                for vehicle in range(8)
            ],
            route_snapshots=[dict(route_id=1, route_number="7", snapshot_ts=start)],
        )
    )
    flagged_df = flag_anomalies(
        warehouse, star.fact_movement, star.dim_vehicle, star.dim_route
    )
    expected = [
        (0, start + timedelta(minutes=5 * window), anomaly)
        for window, (anomaly, _) in faults.items()
    ]
    assert_same_rows(
        rows_of(
            flagged_df.where("is_anomaly"), "vehicle_id_nk", "window_start", "anomaly"
        ),
        expected,
    )


def test_does_not_flag_recurring_congestion_or_large_vehicle_with_null_capacity(
    spark, warehouse
):
    rng = random.Random(1)
    windows = []
    breakdown = datetime(2025, 1, 8, 10, 30)
    for route, day, hour, minute in product(
        range(6), range(6, 11), range(6, 14), range(0, 60, 5)
    ):
        start = datetime(2025, 1, day, hour, minute)
        speed = (
            (10 if (route, hour) == (0, 8) else 25)
            * rng.uniform(0.95, 1.05)
            * ((route, start) != (0, breakdown))
        )
        windows.append(
            (
                *[route] * 4,
                start,
                10,
                speed,
                speed,
                (400 if route == 5 else 30) * rng.uniform(0.95, 1.05),
            )
        )
    schema = """vehicle_sk long, route_sk long, vehicle_id_nk long, route_id_nk long, window_start timestamp_ntz,
        events_count int, avg_speed_kmh double, max_speed_kmh double, avg_passengers_estimated double"""
    vehicles = spark.range(6).selectExpr(
        "id AS vehicle_sk", "if(id < 5, 80, NULL) AS capacity"
    )
    routes = spark.range(6).selectExpr("id AS route_sk", "'bus' AS vehicle_type")
    flagged_df = flag_anomalies(
        warehouse, create_df(spark, schema, windows), vehicles, routes
    ).where("is_anomaly")
    assert rows_of(flagged_df, "route_id_nk", "window_start", "anomaly") == [
        (0, breakdown, "standstill")
    ]


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_predictions_are_finite_and_non_negative_on_edge_case_data(
    spark, request, data
):
    source = request.getfixturevalue(f"{data}_source")

    def collect_predictions(query) -> list:
        return [value for (value,) in rows_of(query(spark, source), PREDICTIONS[query])]

    for values in run_concurrently(
        spark, *(partial(collect_predictions, query) for query in PREDICTIONS)
    ):
        assert bool(values) == (data != "empty")
        assert all(math.isfinite(value) and value >= 0 for value in values)
