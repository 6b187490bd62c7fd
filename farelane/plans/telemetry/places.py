"""Grid-based congestion metrics and stop detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hour,
    lit,
    when,
)

from farelane.functions.geo import grid_cell, is_valid_position
from farelane.functions.numbers import safe_divide, speed_total
from farelane.operators.graph import connected_components
from farelane.operators.joins import lookup_join
from farelane.plans.telemetry.fleet import MAX_SPEED_KMH
from farelane.sources.scratch import materialize

# Map cells are about a kilometre across; stop detection cells are about 55 metres across.
MAP_CELLS_PER_DEGREE = 100
STOP_CELLS_PER_DEGREE = 2_000
CONGESTION_THRESHOLD_KMH = 5
MIN_EVENTS_PER_STOP_CELL = 3

# Stop cell IDs are row-major. The stride exceeds the grid width, so neighbour offsets never wrap around.
_GRID_ROW_STRIDE = 1_000_000
_FORWARD_NEIGHBOUR_OFFSETS = [
    1,
    _GRID_ROW_STRIDE - 1,
    _GRID_ROW_STRIDE,
    _GRID_ROW_STRIDE + 1,
]


def map_cell(cells_per_degree: int) -> list[Column]:
    """Return the ``lat_cell`` and ``lon_cell`` grid index columns for an event."""
    return [
        grid_cell("latitude", cells_per_degree).alias("lat_cell"),
        grid_cell("longitude", cells_per_degree).alias("lon_cell"),
    ]


def congestion(events: DataFrame) -> DataFrame:
    """Compute mean speed and the share of low-speed events per map cell and hour of the day."""
    return (
        events.filter(is_valid_position() & col("speed_kmh").between(0, MAX_SPEED_KMH))
        .groupBy(*map_cell(MAP_CELLS_PER_DEGREE), hour("event_time").alias("hour"))
        .agg(
            count("*").alias("events_count"),
            count_distinct("vehicle_id").alias("vehicles"),
            safe_divide(speed_total(), count("speed_kmh")).alias("avg_speed_kmh"),
            safe_divide(
                count_if(col("speed_kmh") < CONGESTION_THRESHOLD_KMH), count("*")
            ).alias("slow_share"),
        )
    )


def discover_stops(events: DataFrame) -> DataFrame:
    """Detect stops by clustering adjacent grid cells in which vehicles repeatedly report zero speed."""
    stationary_stats = materialize(
        events.filter(is_valid_position() & (col("speed_kmh") == 0))
        .groupBy(*map_cell(STOP_CELLS_PER_DEGREE), "vehicle_id")
        .agg(
            count("*").alias("events"),
            *(F.sum(name).alias(name) for name in ("latitude", "longitude")),
        )
        .withColumn(
            "node", col("lat_cell").cast("bigint") * _GRID_ROW_STRIDE + col("lon_cell")
        )
    )
    dense_cells = stationary_stats.groupBy("node").agg(F.sum("events").alias("events"))
    dense_cells = dense_cells.filter(col("events") >= MIN_EVENTS_PER_STOP_CELL).select(
        "node"
    )
    adjacency_edges = (
        dense_cells.select(
            "node", explode(lit(_FORWARD_NEIGHBOUR_OFFSETS)).alias("offset")
        )
        .selectExpr("node AS source", "node + offset AS target")
        .join(dense_cells.withColumnRenamed("node", "target"), "target", "left_semi")
    )
    cell_to_stop = dense_cells.join(
        connected_components(adjacency_edges), "node", "left"
    ).selectExpr("node", "coalesce(component, node) AS stop")
    is_representative_cell = col("node") == col("stop")
    return (
        lookup_join(stationary_stats, cell_to_stop, ["node"], "inner")
        .groupBy("stop")
        .agg(
            *(
                F.min(when(is_representative_cell, col(name))).alias(name)
                for name in ("lat_cell", "lon_cell")
            ),
            count_distinct("node").alias("cells"),
            F.sum("events").alias("events_count"),
            count_distinct("vehicle_id").alias("vehicles"),
            *(
                safe_divide(F.sum(name), F.sum("events")).alias(name)
                for name in ("latitude", "longitude")
            ),
        )
        .drop("stop")
    )
