"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, struct, when


def compare_states(
    old: DataFrame, new: DataFrame, key: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    """Return one row per key in either snapshot, with its ``old`` and ``new`` values as structs.

    ``merge_action`` is 'inserted', 'deleted', 'updated' or 'kept'. Only changes to the ``compared``
    columns count as an update, and the comparison is null-safe.
    """

    def pack_values(snapshot: DataFrame, name: str) -> DataFrame:
        value_columns = [column for column in snapshot.columns if column not in key]
        return snapshot.select(*key, struct(*value_columns).alias(name))

    is_unchanged = expr(
        " AND ".join(f"old.`{name}` <=> new.`{name}`" for name in compared)
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    joined = pack_values(old, "old").join(pack_values(new, "new"), list(key), "full")
    return joined.withColumn("merge_action", action)
