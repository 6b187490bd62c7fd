"""Deterministic deduplication: an explicit ordering makes the result independent of row order and retries.

Rows are selected with ``min`` over a struct rather than a ranking window. This allows map-side partial
aggregation, so even a heavily skewed key shuffles only one row per task. The same aggregate works in
streaming queries, and is optimized to a ``distinct`` when only the key columns are used.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct


def nulls_last(
    columns: Sequence[str], struct_col: str | None = None, filled: Collection[str] = ()
) -> list[Column]:
    """Return struct fields that sort by ``columns`` (nested in ``struct_col``, if given), nulls last.

    ``filled`` lists columns known to be non-null. Their null flags are omitted to reduce shuffle size.
    """
    prefix = f"{struct_col}." if struct_col else ""
    fields = []
    for name in columns:
        if name not in filled:
            fields.append(f"{prefix}`{name}` IS NULL AS `_no_{name}`")
        fields.append(f"{prefix}`{name}` AS `{name}`")
    return [expr(field) for field in fields]


def deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str] = (),
    first_by: Column | str | None = None,
    filled: Collection[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Keep the first row per key, sorted ascending by ``first_by``, then by ``order_cols`` with nulls last.

    ``aggregates`` are computed over all rows for each key and added as columns under their keyword names.
    """
    remaining_cols = [
        name for name in df.columns if name not in (*key_cols, *order_cols)
    ]
    primary_sort = (
        []
        if first_by is None
        else [expr(first_by) if isinstance(first_by, str) else first_by]
    )
    deduplicated = df.groupBy(*key_cols).agg(
        F.min(
            struct(
                *primary_sort, *nulls_last(order_cols, filled=filled), *remaining_cols
            )
        ).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in key_cols else f"_row.`{name}`" for name in df.columns),
        *aggregates,
    )
