"""Aggregation of timestamped points over many overlapping time spans.

A range join pairs each span with each of its points, which is quadratic for a hot key. Instead, points
are pre-aggregated into hierarchical time buckets, and each span is decomposed into the largest buckets
it fully contains. The number of buckets joined per span is then independent of its point count.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr

from farelane.functions.timestamps import epoch_seconds
from farelane.operators.joins import lookup_join

# Time is measured in ticks: one for each exact second and one for the open interval up to the next.
# Bucket widths in ticks, as powers of two: one tick, two minutes, nine hours, effectively unbounded.
# Each additional level would shuffle every point once more.
_UNBOUNDED_SPAN_LEVELS = (0, 8, 16, 40)


def _tick(ts: str) -> Column:
    return epoch_seconds(ts) + epoch_seconds(
        col(ts) + expr("INTERVAL '0.999999' SECOND")
    )


def _fits_span(bucket_col: str, bits_col: str) -> Column:
    return expr(
        f"_first <= shiftleft({bucket_col}, {bits_col}) AND shiftleft({bucket_col} + 1, {bits_col}) <= _last + 1"
    )


def join_span_summaries(
    spans: DataFrame,
    points: DataFrame,
    key: str,
    aggregates: Sequence[Column],
    max_span_seconds: int | None = None,
) -> DataFrame:
    """Join each span to partial ``aggregates`` that together cover each of its points exactly once.

    ``spans`` must have the join key and inclusive whole-second bounds ``span_start`` and ``span_end``.
    ``points`` must have the join key and ``at``. Group the result by span to merge the partial aggregates,
    which are null for spans without points. Set ``max_span_seconds`` to skip the larger bucket sizes.
    """
    levels = _UNBOUNDED_SPAN_LEVELS
    if max_span_seconds is not None:
        max_bits = (2 * max_span_seconds + 1).bit_length()
        levels = (0, *(bits for bits in levels[1:] if bits < max_bits - 1), max_bits)
    levels_sql = ", ".join(
        f"struct({bits} AS _bits, {outer_bits} AS _outer_bits)"
        for bits, outer_bits in pairwise(levels)
    )
    exploded_levels = expr(f"inline(array({levels_sql}))")

    buckets = (
        points.withColumn("_tick", _tick("at"))
        .select("*", exploded_levels)
        .groupBy(key, "_bits", "_outer_bits", expr("shiftright(_tick, _bits) AS _cell"))
        .agg(*aggregates)
        .withColumn("_outer", expr("shiftright(_cell, _outer_bits - _bits)"))
        .drop("_outer_bits")
    )
    # A bucket is used if the span contains it but not its parent. Such a parent must include one of
    # the span's endpoints, so at most two parents need to be probed per level.
    endpoint_buckets_sql = "array_distinct(array(shiftright(_first, _outer_bits), shiftright(_last, _outer_bits)))"
    probes = (
        spans.withColumns(
            {
                "_first": 2 * epoch_seconds("span_start"),
                "_last": 2 * epoch_seconds("span_end"),
            }
        )
        .select("*", exploded_levels)
        .filter("_bits = 0 OR _last - _first + 1 >= shiftleft(1L, _bits)")
        .withColumn("_outer", explode(expr(endpoint_buckets_sql)))
        .filter(~_fits_span("_outer", "_outer_bits"))
        .drop("_outer_bits")
    )
    joined = lookup_join(
        probes, buckets, [key, "_bits", "_outer"], where=_fits_span("_cell", "_bits")
    )
    return joined.drop("_first", "_last", "_bits", "_outer", "_cell")
