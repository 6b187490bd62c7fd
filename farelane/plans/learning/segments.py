"""K-means segmentation of regular riders by when they travel."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    hour,
    lit,
    struct,
)

from farelane.functions.numbers import safe_divide
from farelane.functions.timestamps import is_peak, is_weekend
from farelane.plans.warehouse import Warehouse
from farelane.session import run_concurrently
from farelane.sources.scratch import materialize
from farelane.sources.tables import TableSpec

RIDER_SEGMENTS = TableSpec(
    "rider_segments",
    "segment int, riders bigint, peak_share double, night_share double, weekend_share double",
    key=("segment",),
)
SHARE_COLUMNS = ("peak_share", "night_share", "weekend_share")
MIN_RIDES = 5
# The hours from late evening to early morning.
NIGHT_HOURS = (20, 21, 22, 23, 0, 1, 2, 3, 4)

# K-means can converge to a poor local optimum, so it is run with several seeds.
_SEEDS = (1, 2, 3)


def build_rider_features(fact_ride: DataFrame) -> DataFrame:
    """Compute the shares of rush-hour, night and weekend rides for riders with at least ``MIN_RIDES`` rides."""
    conditions = (
        is_peak("start_ts"),
        hour("start_ts").isin(*NIGHT_HOURS),
        is_weekend("start_ts"),
    )
    share_exprs = [
        safe_divide(count_if(condition), count("*")).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions)
    ]
    features_df = fact_ride.groupBy("user_id_nk").agg(
        count("*").alias("rides"), *share_exprs
    )
    return features_df.filter(col("rides") >= MIN_RIDES)


def _fit_centroids(
    features_df: DataFrame, num_segments: int
) -> list[tuple[float, ...]]:
    """Fit k-means centroids, sorted by ascending peak share. Riders with equal shares form one weighted point."""
    points_df = materialize(
        features_df.groupBy(*SHARE_COLUMNS).count().sortWithinPartitions(*SHARE_COLUMNS)
    )
    # K-means fails with fewer points than clusters; in that case, use each point as a centroid.
    if (
        len(sample_points := points_df.select(*SHARE_COLUMNS).take(num_segments + 1))
        <= num_segments
    ):
        return sorted(map(tuple, sample_points)) or [(0.0,) * len(SHARE_COLUMNS)]
    points_df = points_df.select(
        array_to_vector(array(*SHARE_COLUMNS)).alias("features"), "count"
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="count", seed=seed, tol=1e-3, solver="row"
        ).fit(points_df)

    models = run_concurrently(
        features_df.sparkSession, *(partial(fit_kmeans, seed) for seed in _SEEDS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(tuple(centroid.tolist()) for centroid in best_model.clusterCenters())


def _nearest_centroid(centroids: list[tuple[float, ...]]) -> Column:
    """Return the index of the centroid closest to a rider's feature vector."""
    distances = [
        sum((col(name) - coord) ** 2 for name, coord in zip(SHARE_COLUMNS, centroid))
        for centroid in centroids
    ]
    indexed_distances = [
        struct(distance, lit(index).alias("segment"))
        for index, distance in enumerate(distances)
    ]
    return array_min(array(*indexed_distances))["segment"]


def segment_riders(
    warehouse: Warehouse, fact_ride: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Return each regular rider's features and nearest ``segment``, and persist each segment's centroid and size."""
    features_df = materialize(build_rider_features(fact_ride))
    riders_df = features_df.withColumn(
        "segment", _nearest_centroid(_fit_centroids(features_df, num_segments))
    )
    summary_df = riders_df.groupBy("segment").agg(
        count("*").alias("riders"), *(avg(name).alias(name) for name in SHARE_COLUMNS)
    )
    warehouse.table(RIDER_SEGMENTS).replace(summary_df)
    return riders_df
