"""Payment marts. Payments are aggregated before joining to rides to avoid fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from farelane.functions.numbers import sum_money, safe_divide
from farelane.operators.joins import lookup_join
from farelane.plans.facts.payments import failed, is_successful
from farelane.plans.marts.demand import revenue, ride_count
from farelane.sources.scratch import materialize


def _collected_amount() -> Column:
    return sum_money(when(is_successful(), col("amount")))


def payments_by_method_and_status(fact_payment: DataFrame) -> DataFrame:
    """Aggregate payment counts and amounts by method and status, with each method's success rate."""
    # Status can be free-form error text, so a method may have too many values for one window partition.
    status_totals = materialize(
        fact_payment.groupBy("payment_method", "status").agg(
            count("*").alias("payments"), sum_money("amount").alias("amount_total")
        )
    )
    success_count = F.sum(when(is_successful(), col("payments")).otherwise(0))
    success_rates = status_totals.groupBy("payment_method").agg(
        safe_divide(success_count, F.sum("payments")).alias("method_success_share")
    )
    return lookup_join(status_totals, success_rates, ["payment_method"], "inner")


def payments_per_ride(fact_payment: DataFrame) -> DataFrame:
    """Return the total and successful payment counts and the amount collected for each ride ID."""
    return (
        fact_payment.filter("ride_id_nk IS NOT NULL")
        .groupBy("ride_id_nk")
        .agg(
            count("*").alias("payments"),
            count_if(is_successful()).alias("successful_payments"),
            _collected_amount().alias("paid_amount"),
        )
    )


def reconcile_payments(fact_ride: DataFrame, fact_payment: DataFrame) -> DataFrame:
    """Reconcile each ride ID in either fact table, expecting one successful payment equal to the fare."""
    outcome = expr("""CASE
            WHEN is_ride IS NULL THEN 'no_ride'
            WHEN payments = 0 THEN 'no_payment'
            WHEN successful_payments = 0 THEN 'unpaid'
            WHEN successful_payments > 1 THEN 'paid_repeatedly'
            WHEN fare_amount IS NULL OR paid_amount IS NULL THEN 'amount_unknown'
            WHEN fare_amount != paid_amount THEN 'amount_differs'
            ELSE 'matched'
        END""")
    return (
        fact_ride.selectExpr("ride_id_nk", "fare_amount", "true AS is_ride")
        .join(payments_per_ride(fact_payment), "ride_id_nk", "full")
        .fillna(0, ["payments", "successful_payments"])
        .withColumn("outcome", outcome)
        .drop("is_ride")
    )


def retry_recovery(fact_payment: DataFrame) -> DataFrame:
    """Summarize recovery of rides whose first payment was declined, by the declined payment method.

    The declined amount of unrecovered rides is reported as lost revenue. Unsettled payments are ignored.
    """
    attempt = struct(
        "created_ts", "payment_id_nk", "status", "payment_method", "amount"
    )
    first_attempts = (
        fact_payment.filter(isnotnull("ride_id_nk") & (is_successful() | failed()))
        .groupBy("ride_id_nk")
        .agg(
            F.min(attempt).alias("first"),
            F.min(when(is_successful(), attempt)).alias("paid"),
        )
        .select("first.*", "paid")
    )
    method_changed = expr(
        "paid IS NOT NULL AND NOT paid.payment_method <=> payment_method"
    )
    return (
        first_attempts.filter(failed())
        .groupBy("payment_method")
        .agg(
            count("*").alias("declined_rides"),
            count("paid").alias("recovered_rides"),
            count_if(method_changed).alias("switched_method_rides"),
            avg(expr("bigint(paid.created_ts - created_ts)")).alias("avg_recovery_sec"),
            sum_money(when(isnull("paid"), col("amount"))).alias("lost_amount"),
        )
    )


def user_activity(
    dim_user: DataFrame, fact_ride: DataFrame, fact_payment: DataFrame
) -> DataFrame:
    """Summarize rides, favourite route, fares and payments per user, including inactive users."""
    user_route_stats = fact_ride.groupBy("user_id_nk", "route_id_nk").agg(
        ride_count(),
        F.min("start_ts").alias("first"),
        F.max("start_ts").alias("last"),
        revenue(),
    )
    ride_stats = user_route_stats.groupBy("user_id_nk").agg(
        F.sum("rides").alias("rides"),
        F.min("first").alias("first_ride_ts"),
        F.max("last").alias("last_ride_ts"),
        F.min(struct(-col("rides"), "route_id_nk"))["route_id_nk"].alias(
            "favourite_route_id"
        ),
        sum_money("revenue").alias("fares_total"),
    )
    payment_stats = fact_payment.groupBy("user_id_nk").agg(
        _collected_amount().alias("paid_total"),
        count_if(failed()).alias("failed_payments"),
    )
    return (
        dim_user.select("user_id_nk")
        .join(ride_stats, "user_id_nk", "left")
        .join(payment_stats, "user_id_nk", "left")
        .fillna(0, ["rides", "failed_payments"])
    )
