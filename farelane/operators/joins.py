"""Skew-tolerant joins used for every many-to-one lookup in the library."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a lookup table with few rows per key.

    No broadcast hint is used: Spark broadcasts ``lookup_df`` if it is under the session's threshold and
    shuffles otherwise. Adaptive query execution then splits skewed partitions across tasks, but only if
    both sides are shuffled for this join. A table that was just grouped by the join keys would keep its
    partitioning and silently disable skew handling. Null-safe equality prevents this, because Spark then
    partitions by an expression of the keys. It also means that null keys match each other.

    ``where`` is an additional join condition. Each column name it references must exist on only one side.
    """
    key_aliases = {name: f"_lookup_{name}" for name in join_keys}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    if where is not None:
        condition &= where
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows with a matching key in ``keys_df``, which should have few rows per key."""
    return lookup_join(df, keys_df.select(*join_keys), join_keys, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``keys_df``, which should have few rows per key."""
    return lookup_join(df, keys_df.select(*join_keys), join_keys, "left_anti")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *others = dfs
    for df in others:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
