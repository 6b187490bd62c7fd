"""Helpers that split linked rows into valid fact rows and quarantined rows.

A row with a missing required dimension must not fail the load or be dropped, because its user or route
often arrives a few days late. Dimension lookups are outer joins, and these helpers split their result.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, expr, isnull, lit, when

from farelane.functions.timestamps import instant
from farelane.sources.tables import Draft, StoredTable


def _is_resolved(dimensions: tuple[str, ...]) -> Column:
    return expr(" AND ".join(f"{name}_sk IS NOT NULL" for name in dimensions))


def filter_resolved(linked_df: DataFrame, *dimensions: str) -> DataFrame:
    """Return the rows with a non-null ``<dimension>_sk`` for every given dimension."""
    return linked_df.filter(_is_resolved(dimensions))


def reason(*dimensions: str) -> Column:
    """Return the quarantine reason, such as 'unknown_user' or 'unknown_user_and_route'; null for resolved rows."""
    missing_dimensions = concat_ws(
        "_and_", *(when(isnull(f"{name}_sk"), name) for name in dimensions)
    )
    return when(~_is_resolved(dimensions), concat(lit("unknown_"), missing_dimensions))


def filter_unresolved(linked_df: DataFrame, *dimensions: str) -> DataFrame:
    """Return the rows missing a surrogate key for any given dimension, with a ``reason`` column."""
    return linked_df.filter(~_is_resolved(dimensions)).withColumn(
        "reason", reason(*dimensions)
    )


def with_load_timestamp(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Add the run timestamp as ``load_dt``."""
    return df.withColumn("load_dt", instant(run_ts))


def write_fact_draft(
    fact_table: StoredTable, linked_df: DataFrame, run_ts: datetime, *dimensions: str
) -> Draft:
    """Write a fact table draft, routing unresolved rows to the null partition in the same pass."""
    partition_col = fact_table.spec.partition_by
    return fact_table.draft(
        with_load_timestamp(linked_df, run_ts).withColumn(
            partition_col, when(_is_resolved(dimensions), col(partition_col))
        )
    )
