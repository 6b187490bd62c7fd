"""Payment failure risk scoring."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, least, lit

from farelane.plans.facts.payments import failed, is_successful
from farelane.plans.learning.factors import Effect, FactorModel
from farelane.plans.learning.ratings import evaluate_auc_and_calibration, report
from farelane.plans.warehouse import Warehouse
from farelane.sources.scratch import materialize

# Failures are rare, so a level needs many examples before its observed rate is reliable.
PAYMENT_FAILURE_MODEL = FactorModel(
    "payment_failure",
    [
        Effect(("payment_method",), credibility=30),
        Effect(("hour",), credibility=200),
        Effect(("user_id_nk",), credibility=60),
    ],
    default_rate=0.05,
)


def score_failure_risk(
    warehouse: Warehouse, fact_payment: DataFrame, scored_from: date
) -> DataFrame:
    """Fit failure rates by method, hour and user on settled payments before ``scored_from``, and score the rest."""
    settled_df = materialize(
        fact_payment.filter(is_successful() | failed()).select(
            "payment_id_nk",
            "user_id_nk",
            "payment_method",
            hour("created_ts").alias("hour"),
            (col("payment_date") >= scored_from).alias("is_scored"),
            failed().alias("actual"),
        )
    ).withColumn("exposure", lit(1))
    PAYMENT_FAILURE_MODEL.fit(
        warehouse,
        settled_df.filter("NOT is_scored").withColumnRenamed("actual", "target"),
    )
    scored_df = PAYMENT_FAILURE_MODEL.predict(warehouse, settled_df.filter("is_scored"))
    scored_df = scored_df.withColumn("predicted", least("predicted", lit(1.0)))
    report(
        warehouse, PAYMENT_FAILURE_MODEL.name, evaluate_auc_and_calibration(scored_df)
    )
    return scored_df.selectExpr(
        "payment_id_nk", "actual AS is_failed", "predicted AS failure_probability"
    )
