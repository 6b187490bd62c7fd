"""User and time dimension key lookups for payments.

The ride id is a degenerate dimension. It isn't validated, since a payment can arrive before its ride.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from farelane.functions.keys import time_key
from farelane.functions.timestamps import day_of, floor_time
from farelane.operators.joins import lookup_join

# Select expressions that reconstruct the staged payment from a ``link_payments`` row.
STAGED_COLUMN_EXPRS = (
    "payment_id_nk AS payment_id",
    "ride_id_nk AS ride_id",
    "user_id_nk AS user_id",
    "amount",
    "payment_method",
    "status",
    "as_staged.created_at",
    "as_staged.landed_at",
)


def is_successful() -> Column:
    """Return whether a payment succeeded. Only the exact status 'success' matches."""
    return col("status") == "success"


def failed() -> Column:
    """Return whether a payment was declined."""
    return col("status") == "failed"


def link_payments(
    stg_payments: DataFrame, dim_user: DataFrame, *extra_cols: str
) -> DataFrame:
    """Map staged payments to the fact schema plus ``extra_cols``. ``user_sk`` is null for unknown users."""
    return lookup_join(
        stg_payments,
        dim_user.selectExpr("user_id_nk AS user_id", "user_sk"),
        ["user_id"],
    ).select(
        expr("payment_id AS payment_id_nk"),
        "user_sk",
        time_key("created_at").alias("time_sk"),
        expr("user_id AS user_id_nk"),
        expr("ride_id AS ride_id_nk"),
        floor_time("created_at").alias("created_ts"),
        "amount",
        "payment_method",
        "status",
        expr("struct(created_at, landed_at) AS as_staged"),
        day_of("created_at").alias("payment_date"),
        *extra_cols,
    )
