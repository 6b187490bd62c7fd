"""Model evaluation on holdout data, with metrics persisted alongside the model."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor

from farelane.functions.numbers import safe_divide
from farelane.operators.joins import lookup_join
from farelane.operators.medians import summarize_with_median
from farelane.plans.warehouse import Warehouse
from farelane.sources.tables import TableSpec

log = logging.getLogger(__name__)

_SCORE_BINS = 10_000


def _metrics_table_spec(model_name: str) -> TableSpec:
    return TableSpec(
        f"{model_name}_ratings", "metric string, value double", key=("metric",)
    )


def read_model_metrics(
    warehouse: Warehouse, model_name: str
) -> dict[str, float | None]:
    """Return the metrics from the model's latest scoring run."""
    return dict(warehouse.table(_metrics_table_spec(model_name)).read().collect())


def report(warehouse: Warehouse, model_name: str, metrics_df: DataFrame) -> None:
    """Persist and log a single row of metrics."""
    numeric_df = metrics_df.select(
        *(col(name).cast("double") for name in metrics_df.columns)
    )
    warehouse.table(_metrics_table_spec(model_name)).replace(
        numeric_df.unpivot([], None, "metric", "value")
    )
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", model_name, read_model_metrics(warehouse, model_name))


def evaluate_against_baseline(scored_df: DataFrame, power: int = 1) -> DataFrame:
    """Compute the mean absolute (or squared) error of ``predicted`` and ``baseline`` against ``actual``."""
    error = expr(f"avg(pow(abs(predicted - actual), {power}))")
    baseline_error = expr(f"avg(pow(abs(baseline - actual), {power}))")
    return scored_df.agg(
        count("*").alias("rated_rows"),
        error.alias("error"),
        baseline_error.alias("baseline_error"),
        safe_divide(error, baseline_error).alias("error_ratio"),
    )


def evaluate_against_median(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compare mean absolute error with a baseline that always predicts the training median of ``actual``."""
    median = summarize_with_median(train_df, [], "actual").select("median").scalar()
    return evaluate_against_baseline(scored_df.withColumn("baseline", median))


def evaluate_auc_and_calibration(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC AUC and mean bias of ``predicted`` against the boolean label ``actual``."""
    histogram_df = scored_df.groupBy(
        floor(col("predicted") * _SCORE_BINS).alias("band"), "predicted"
    ).agg(
        count_if("actual").alias("hits"),
        count_if(~col("actual")).alias("misses"),
        F.sum("predicted").alias("expected_hits"),
    )
    # Sort exact scores within each bin, so only the bin totals are shuffled to a single partition.
    negatives_in_lower_bins = F.sum(F.sum("misses")).over(
        Window.orderBy("band")
    ) - F.sum("misses")
    histogram_df = lookup_join(
        histogram_df,
        histogram_df.groupBy("band").agg(negatives_in_lower_bins.alias("lower")),
        ["band"],
        "inner",
    )
    running_negatives_in_bin = F.sum("misses").over(
        Window.partitionBy("band").orderBy("predicted")
    )
    negatives_ranked_below = col("lower") + running_negatives_in_bin - col("misses") / 2
    positives = F.sum("hits").cast("double")
    negatives = F.sum("misses").cast("double")
    return histogram_df.withColumn("outranked", negatives_ranked_below).agg(
        (positives + negatives).alias("rated_rows"),
        safe_divide(F.sum(col("hits") * col("outranked")), positives * negatives).alias(
            "roc_area"
        ),
        safe_divide(F.sum("expected_hits") - positives, positives + negatives).alias(
            "mean_bias"
        ),
    )
