"""Key constraint checks. Parquet does not enforce constraints, so each check queries for violating rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from farelane.operators.joins import union_all


class IntegrityError(RuntimeError):
    """Raised when data violates a constraint that the warehouse guarantees to its readers."""


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate values of a unique key, with their ``count``."""
    return rows.groupBy(*key).count().filter("count > 1")


def repeated_long_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate values of a wide key. Checks hashes eagerly, and full keys only if a hash repeats."""
    hashes = rows.select(xxhash64(*key).alias("key_hash"))
    return repeated_keys(
        rows.limit(0) if repeated_keys(hashes, ["key_hash"]).isEmpty() else rows, key
    )


def _has_any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def incomplete_rows(rows: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any required column."""
    return rows.filter(_has_any_null(required_columns))


def has_valid_keys(
    rows: DataFrame,
    surrogate_key: str,
    expected_key: Column,
    required_columns: Sequence[str],
) -> bool:
    """Check in a single scan that required columns are non-null and the primary and surrogate keys are unique.

    ``expected_key`` derives ``surrogate_key`` from the primary key. If every row matches it, a unique surrogate key
    implies a unique primary key. Rows with other surrogate keys may still be valid, but need the full checks.
    """
    valid_key = when(
        ~_has_any_null(required_columns) & (col(surrogate_key) == expected_key),
        col(surrogate_key),
    )
    return (
        rows.groupBy(valid_key.alias("key"))
        .count()
        .filter("count > 1 OR key IS NULL")
        .isEmpty()
    )


def find_orphan_keys(
    rows: DataFrame, columns: Sequence[str], parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null foreign key values missing from ``parent_df``, with their ``count``.

    Values are aggregated before the join, so a hot key contributes only one row to it.
    """
    foreign_keys = rows.select(explode(array(*columns)).alias(parent_key)).dropna()
    return (
        foreign_keys.groupBy(parent_key)
        .count()
        .join(parent_df.select(parent_key), parent_key, "left_anti")
    )


def find_constraint_violations(
    rows: DataFrame,
    required_columns: Sequence[str],
    references: Mapping[str, tuple[Sequence[str], DataFrame]],
) -> DataFrame:
    """Find not-null and foreign key violations in a single scan, each labelled with its ``rule`` name.

    ``references`` maps each parent table name to the bigint columns that reference it and the parent's keys. A null
    in a required column is treated as an orphan reference, and rows with identical required columns count once.
    """
    rules = ["not null", *(f"foreign key to {parent}" for parent in references)]
    child_keys, parent_keys = [
        (0, when(_has_any_null(required_columns), xxhash64(*required_columns)))
    ], []
    for rule_id, (columns, keys) in enumerate(references.values(), 1):
        child_keys += [(rule_id, col(column)) for column in columns]
        parent_keys.append(keys.toDF("key").withColumn("rule", lit(rule_id)))
    pairs = array(
        *(
            struct(lit(rule_id).alias("rule"), key.alias("key"))
            for rule_id, key in child_keys
        )
    )
    # Put the key first, since the join sorts fastest on a high-cardinality leading column.
    key_counts = rows.select(inline(pairs)).dropna().groupBy("key", "rule").count()
    violations = (
        key_counts.join(union_all(*parent_keys), ["key", "rule"], "left_anti")
        if parent_keys
        else key_counts
    )
    return violations.select(get(lit(rules), col("rule")).alias("rule"), "key", "count")


def enforce_constraints(violations: Mapping[str, DataFrame]) -> None:
    """Evaluate named constraints in one Spark action, and raise if any has violating rows.

    If a DataFrame has a ``rule`` column, its value is appended to the reported constraint name.
    """
    if not violations:
        return
    labelled = [
        rows.select(
            concat_ws(" ", lit(name), *{"rule"}.intersection(rows.columns)).alias(
                "constraint"
            )
        )
        for name, rows in violations.items()
    ]
    # Aggregate before the union. Otherwise the checks would share one stage, increasing its task size.
    violation_counts = union_all(
        *(rows.groupBy("constraint").count() for rows in labelled)
    ).collect()
    if violation_counts:
        raise IntegrityError(
            "; ".join(
                f"{name}: {n} violation(s)" for name, n in sorted(violation_counts)
            )
        )
