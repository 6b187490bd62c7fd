"""Sequential and portable surrogate keys for systems outside the warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from farelane.functions.keys import portable_key
from farelane.functions.timestamps import epoch_seconds
from farelane.operators.joins import union_all
from farelane.operators.ordered import OrderedGroups


def _get_id_arrivals(raw_users: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    """Return every occurrence of a non-null user or vehicle id with its arrival time."""
    return union_all(
        raw_users.selectExpr(
            "'dim_user' AS dimension", "user_id AS natural_key", "landed_at"
        ),
        raw_vehicles.selectExpr(
            "'dim_vehicle' AS dimension", "vehicle_id AS natural_key", "landed_at"
        ),
    ).filter("natural_key IS NOT NULL")


def serial_keys(raw_users: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    """Assign gapless keys starting at 1, emulating a database sequence across successive batches.

    Ordering by first arrival time and then by id assigns keys for all batches in one pass, and ensures
    that later batches only append to the sequence.
    """
    first_seen = (
        _get_id_arrivals(raw_users, raw_vehicles)
        .groupBy("dimension", "natural_key")
        .agg(F.min("landed_at").alias("first_landed_at"))
    )
    ordered = OrderedGroups.of(
        first_seen, ["dimension"], ["first_landed_at", "natural_key"]
    )
    return ordered.with_position("surrogate_key").rows


def portable_keys(
    raw_users: DataFrame, raw_vehicles: DataFrame, dim_route: DataFrame
) -> DataFrame:
    """Generate MD5-based keys for users, vehicles and route versions, and flag hash collisions."""
    route_natural_key = concat_ws("#", "route_id_nk", epoch_seconds("valid_from"))
    natural_keys = union_all(
        _get_id_arrivals(raw_users, raw_vehicles).select(
            "dimension", col("natural_key").cast("string")
        ),
        dim_route.select(
            lit("dim_route").alias("dimension"), route_natural_key.alias("natural_key")
        ),
    ).distinct()
    return flag_collisions(
        natural_keys.withColumn("surrogate_key", portable_key("natural_key"))
    )


def flag_collisions(keys: DataFrame) -> DataFrame:
    """Add ``collides``, true if another natural key in the dimension has the same surrogate key."""
    key_count = count("*").over(Window.partitionBy("dimension", "surrogate_key"))
    return keys.withColumn("collides", key_count > 1)
