"""A multiplicative model that is fitted with aggregations and scored with joins.

    prediction = exposure * overall rate * factor(route) * factor(hour) * ...

Each factor is the ratio of a level's observed total to the total predicted by the preceding factors,
shrunk towards 1 for levels with few examples (credibility weighting, as in insurance rating). Fitting
takes one aggregation per effect instead of many passes, effects can use high-cardinality features such
as the user ID, and unseen levels leave the prediction unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from farelane.operators.joins import lookup_join, union_all
from farelane.plans.learning.features import FEATURE_TYPES
from farelane.plans.warehouse import Warehouse
from farelane.sources.scratch import materialize
from farelane.sources.tables import TableSpec

_OVERALL = "overall"


@dataclass(frozen=True)
class Effect:
    """One factor per combination of ``features`` values. A level with ``credibility`` examples gets 50% weight."""

    features: tuple[str, ...]
    credibility: float

    @property
    def name(self) -> str:
        return "_and_".join(self.features)

    def fit(self, aggregated_df: DataFrame) -> DataFrame:
        """Compute each level's factor as the credibility-weighted ratio of ``observed`` to ``predicted``."""
        credibility_weight = f"sum(examples) / (sum(examples) + {self.credibility}D)"
        observed_ratio = "coalesce(try_divide(sum(observed), sum(predicted)), 1)"
        return aggregated_df.groupBy(
            lit(self.name).alias("effect"), *self.features
        ).agg(
            expr(f"1 + {credibility_weight} * ({observed_ratio} - 1) AS factor"),
            expr("sum(examples) AS examples"),
        )

    def apply(self, df: DataFrame, factors_df: DataFrame) -> DataFrame:
        """Multiply ``predicted`` by each row's factor. A null feature value is treated as its own level."""
        joined_df = lookup_join(
            df, factors_df.select(*self.features, "factor"), self.features
        )
        return joined_df.withColumn(
            "predicted", expr("predicted * coalesce(factor, 1)")
        ).drop("factor")


@dataclass(frozen=True)
class FactorModel:
    """A model with effects ordered from coarse to fine. Falls back to ``default_rate`` without training data."""

    name: str
    effects: Sequence[Effect]
    default_rate: float

    @property
    def features(self) -> list[str]:
        return list(
            dict.fromkeys(name for effect in self.effects for name in effect.features)
        )

    @property
    def table(self) -> TableSpec:
        """The model's table spec: one row per factor, with nulls for features its effect doesn't use."""
        feature_schema = ", ".join(
            f"{name} {FEATURE_TYPES[name]}" for name in self.features
        )
        schema = f"effect string, {feature_schema}, factor double, examples bigint"
        return TableSpec(
            f"{self.name}_model",
            schema,
            ("effect", *self.features),
            partition_by="effect",
        )

    def fit(
        self, warehouse: Warehouse, train_df: DataFrame, stands_for: str = "1"
    ) -> None:
        """Fit and persist the model. Rows need the features, a non-negative ``target`` and a positive ``exposure``.

        For pre-aggregated input, ``stands_for`` names the column that holds each row's example count.
        """
        aggregated_df = materialize(
            train_df.groupBy(*self.features).agg(
                expr(f"sum({stands_for}) AS examples"),
                expr("sum(double(target)) AS observed"),
                expr("sum(double(exposure)) AS exposure"),
            )
        )
        base_rate, example_count = aggregated_df.selectExpr(
            "sum(observed) / sum(exposure)", "coalesce(sum(examples), 0)"
        ).first()
        base_rate = base_rate if example_count else float(self.default_rate)
        base_rate_sql = f"SELECT '{_OVERALL}' AS effect, ? AS factor, ? AS examples"
        factor_dfs = [warehouse.spark.sql(base_rate_sql, [base_rate, example_count])]

        aggregated_df = aggregated_df.withColumn(
            "predicted", col("exposure") * base_rate
        )
        for effect in self.effects:
            factor_dfs.append(materialize(effect.fit(aggregated_df)))
            aggregated_df = effect.apply(aggregated_df, factor_dfs[-1])
        warehouse.table(self.table).replace(union_all(*factor_dfs))

    def predict(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column using the persisted model. Rows need the features and an ``exposure``."""
        model_table = warehouse.table(self.table)
        if not model_table.exists():
            raise ValueError(
                f"the model {self.name} has not been trained in {warehouse.location}"
            )
        base_rate = model_table.read([_OVERALL]).select("factor").first().factor
        df = df.withColumn("predicted", col("exposure") * base_rate)
        for effect in self.effects:
            df = effect.apply(df, model_table.read([effect.name]))
        return df
