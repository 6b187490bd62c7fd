"""Find fact rows that may be affected by route history changes, without a full table scan."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.timestamps import is_valid_at
from farelane.operators.joins import lookup_join
from farelane.sources.basis import SourceLineage
from farelane.sources.scratch import materialize
from farelane.sources.tables import StoredTable, partition_of


def find_rows_on_changed_routes(
    fact: StoredTable,
    dim_route: StoredTable,
    get_periods: Callable[[DataFrame], DataFrame],
    route_col: str,
    time_col: str,
) -> DataFrame:
    """Return the fact rows whose ``route_col`` no longer resolves to the linked version at ``time_col``.

    ``get_periods`` maps the dimension to validity periods: ``route_col``, ``route_sk``, ``starts`` and ``ends``.
    A new version only truncates the latest period, so usually only the most recent partitions are read.
    """
    lineage = SourceLineage(fact, dim_route)
    if not lineage.has_changed:
        return fact.read([])
    if (previous_routes := lineage.earlier_rows()) is None:
        return fact.read()
    current_periods = get_periods(dim_route.read()).withColumnRenamed(
        "ends", "ends_now"
    )
    joined = get_periods(previous_routes).join(
        current_periods, [route_col, "route_sk", "starts"], "left"
    )
    stale_periods = materialize(
        joined.selectExpr(route_col, "nvl(ends_now, starts) AS since", "ends").filter(
            "since < ends"
        )
    )
    min_ts, max_ts = stale_periods.agg(F.min("since"), F.max("ends")).first()
    days = set(map(partition_of, fact.folders())) if min_ts else ()
    candidates = fact.read(
        [day for day in days if str(min_ts.date()) <= day <= str(max_ts.date())]
    )
    return lookup_join(
        candidates,
        stale_periods,
        [route_col],
        "left_semi",
        is_valid_at(time_col, "since", "ends"),
    )
