"""Reference SQL definitions (DuckDB dialect) of the named queries over the raw tables.

Each ``sql/<name>.sql`` next to a query's code defines one result, favouring clarity over performance,
and the tests compare the Spark output against it. Hashed surrogate keys are omitted because their values
are opaque. A statement may select from another result by name, or from ``<name>__<variant>`` to evaluate
that result with some inputs overridden, such as ``dim_user__until_cutoff``.
"""

import re
from functools import cache
from pathlib import Path

from farelane.plans.defaults import CUTOFF
from farelane.sources.raw import ENTITY_TABLES

_CUTOFF = f"TIMESTAMP '{CUTOFF}'"
_LAST_SNAPSHOT = "(SELECT max(snapshot_ts) FROM route_snapshots)"
_CUTOFF_SNAPSHOT = (
    f"(SELECT max(snapshot_ts) FROM route_snapshots WHERE snapshot_ts <= {_CUTOFF})"
)
_SNAPSHOTS = "SELECT * FROM route_snapshots WHERE snapshot_ts"
_UNTIL_CUTOFF = {
    table.name: f"SELECT * FROM {table.name} WHERE {table.arrival} <= {_CUTOFF}"
    for table in ENTITY_TABLES
}

# Input overrides for each variant, mapping table names to replacement queries.
VARIANTS = {
    "until_cutoff": _UNTIL_CUTOFF,
    "without_cutoff_snapshot": {"route_snapshots": f"{_SNAPSHOTS} <> {_CUTOFF}"},
    "only_run": {"route_snapshots": f"{_SNAPSHOTS} = {_LAST_SNAPSHOT}"},
    "first_run": {
        **_UNTIL_CUTOFF,
        "route_snapshots": f"{_SNAPSHOTS} = {_CUTOFF_SNAPSHOT}",
    },
    "second_run": {
        "route_snapshots": f"{_SNAPSHOTS} IN ({_CUTOFF_SNAPSHOT}, {_LAST_SNAPSHOT})"
    },
    "of_messages": {"stg_vehicle_positions": "SELECT * FROM stg_position_messages"},
    "of_archive_and_messages": {
        "stg_vehicle_positions": "SELECT * FROM archived_and_new_events"
    },
    "of_timely_events": {"stg_vehicle_positions": "SELECT * FROM timely_events"},
}

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    package_dir = Path(__file__).parents[1]
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in package_dir.rglob("sql/*.sql")
    }


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _load_statements()


def get_sql_definition(name: str) -> str:
    """Return the SQL for a named result or one of its variants, ready to run against the raw tables."""
    if not has_definition(name.partition("__")[0]):
        raise KeyError(name)
    return with_dependency_ctes(f"SELECT * FROM {name}")


def with_dependency_ctes(statement: str) -> str:
    """Return the statement with all its transitive dependencies defined as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_references(sql: str, variant: str) -> str:
        return _TABLE_REFERENCE_PATTERN.sub(
            lambda match: f"{match[1]} {register_cte(match[2], variant)}", sql
        )

    def register_cte(table: str, variant: str) -> str:
        """Register a table's CTE after its dependencies and return the name to reference it by."""
        table, _, explicit_variant = table.partition("__")
        variant = explicit_variant or variant
        override_sql = VARIANTS[variant].get(table) if variant else None
        if not override_sql and not has_definition(table):
            return table
        alias = f"{table}__{variant}" if variant else table
        if alias not in ctes:
            ctes[alias] = (
                resolve_references(override_sql, "")
                if override_sql
                else resolve_references(_load_statements()[table], variant)
            )
        return alias

    ctes["result"] = resolve_references(statement, "")
    body = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql}\n)" for alias, sql in ctes.items()
    )
    return f"WITH {body}\nSELECT * FROM result"
