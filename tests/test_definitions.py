"""Test that every query with a reference SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farelane.plans.catalog import named_queries
from farelane.plans.definitions import get_sql_definition, has_definition
from tests.helpers import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in named_queries().items() if has_definition(name)
}

# The SQL definitions omit surrogate keys. Each one must map one-to-one to these natural key columns.
NATURAL_KEYS = {
    "user_sk": ("user_id_nk",),
    "vehicle_sk": ("vehicle_id_nk",),
    "route_sk": ("route_id_nk", "valid_from", "route_valid_from"),
    "time_sk": ("created_ts", "window_start"),
    "start_time_sk": ("start_ts",),
    "end_time_sk": ("end_ts",),
    "id": ("vehicle_id_nk", "route_id_nk", "window_start"),
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(f"{request.param}_source")


@pytest.fixture(scope="module")
def results(request, spark, source):
    """Run the selected queries concurrently, since a single query on such small tables leaves most cores idle."""

    def run_query(name: str):
        result_df = QUERIES[name](spark, source)
        return result_df.columns, result_df.collect()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in module_items)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def assert_one_to_one(
    rows: list, surrogate_key: str, natural_key_columns: list[str]
) -> None:
    pairs = {
        (row[surrogate_key], tuple(row[column] for column in natural_key_columns))
        for row in rows
    }
    assert len(pairs) == len({sk for sk, _ in pairs}) == len({nk for _, nk in pairs})
    assert all((sk is None) == (nk[0] is None) for sk, nk in pairs)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(name, source, results):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql(source, get_sql_definition(name))

    assert [
        column for column in columns if column in expected_columns
    ] == expected_columns
    assert_same_rows(
        [tuple(row[column] for column in expected_columns) for row in rows],
        expected_rows,
    )
    for key in set(columns) - set(expected_columns):
        if key == "previous_user_sk":
            assert all(
                r[key] == (None if r.merge_action == "inserted" else r.user_sk)
                for r in rows
            )
        else:
            assert_one_to_one(
                rows, key, [column for column in NATURAL_KEYS[key] if column in columns]
            )
