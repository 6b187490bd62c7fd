"""Integrity checks for the route dimension's SCD Type 2 history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, pmod, xxhash64

from farelane.functions.timestamps import is_valid_at
from farelane.operators.constraints import enforce_constraints
from farelane.operators.joins import lookup_join
from farelane.sources.scratch import materialize

_VERSIONS_PER_BUCKET = 64


def audit_versions(versions: DataFrame) -> DataFrame:
    """Count versions, current rows, inverted validity intervals, overlapping pairs and gaps per route.

    Overlaps are counted without a self-join, using a sweep line over the distinct start and end
    timestamps with a running count of active versions.
    """
    valid_interval_flag = "int(valid_from < valid_to)"
    boundaries = versions.selectExpr(
        "route_id_nk",
        f"""stack(2,
            valid_from, 1, int(is_current), {valid_interval_flag}, 0, 0,
            valid_to, 0, 0, 0, {valid_interval_flag}, int(NOT is_current)
        ) AS (at, versions, current_rows, opening, closing, superseded)""",
    )
    boundary_counts = boundaries.groupBy("route_id_nk", "at").agg(
        *(F.sum(name).alias(name) for name in boundaries.columns[2:])
    )
    active_count = F.sum(col("opening") - col("closing")).over(
        Window.partitionBy("route_id_nk").orderBy("at")
    )
    return (
        boundary_counts.withColumn("valid", active_count)
        .groupBy("route_id_nk")
        .agg(
            expr("sum(versions) AS versions"),
            expr("sum(current_rows) AS current_rows"),
            expr("sum(versions - opening) AS inverted_rows"),
            expr(
                "sum(opening * (valid - opening) + opening * (opening - 1) div 2) AS overlapping_pairs"
            ),
            expr("sum(if(valid = 0, superseded, 0)) AS gaps"),
        )
        .withColumn(
            "is_sound",
            expr("current_rows = 1 AND inverted_rows + overlapping_pairs + gaps = 0"),
        )
    )


def validate_route_history(dim_route: DataFrame) -> None:
    """Raise IntegrityError unless every route's versions are contiguous and non-overlapping."""
    enforce_constraints(
        {"dim_route versions": audit_versions(dim_route).filter("NOT is_sound")}
    )


def find_route_number_conflicts(dim_route: DataFrame) -> DataFrame:
    """Find periods in which versions of two routes share the same public route number.

    A conflict begins when one version starts while another is active. Joining on that timestamp avoids
    generating non-overlapping pairs. Versions with the same start are salted into buckets, which spreads
    the conflicts of a heavily skewed route number across many tasks.
    """
    numbered_routes = dim_route.filter("route_number IS NOT NULL")
    versions = materialize(
        numbered_routes.select("route_number", "route_id_nk", "valid_from", "valid_to")
    )
    version_starts = versions.selectExpr(
        "route_number",
        "valid_from AS clash_from",
        "route_id_nk AS newcomer",
        "valid_to AS newcomer_until",
    )
    join_keys = ["route_number", "clash_from"]
    buckets = version_starts.groupBy(*join_keys).agg(
        ceil(count("*") / _VERSIONS_PER_BUCKET).alias("lanes")
    )
    salted_starts = lookup_join(version_starts, buckets, join_keys, "inner").withColumn(
        "lane", pmod(xxhash64("newcomer"), "lanes")
    )
    active_versions = lookup_join(
        versions, buckets, ["route_number"], "inner", is_valid_at("clash_from")
    ).withColumn("lane", explode(expr("sequence(0, lanes - 1)")))
    precedes = expr("valid_from < clash_from OR route_id_nk < newcomer")
    return lookup_join(
        active_versions,
        salted_starts.drop("lanes"),
        [*join_keys, "lane"],
        "inner",
        precedes,
    ).selectExpr(
        "least(route_id_nk, newcomer) AS route_id_a",
        "greatest(route_id_nk, newcomer) AS route_id_b",
        "clash_from",
        "least(valid_to, newcomer_until) AS clash_to",
        "route_number",
    )
