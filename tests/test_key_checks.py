"""Test that key validation and time dimension updates use few scans without missing violations."""

import pytest
from pyspark.sql.functions import col, lit

from farelane.functions.timestamps import from_epoch_seconds
from farelane.operators.constraints import IntegrityError
from farelane.plans.dimensions import instants
from farelane.plans.loads.batch import load_warehouse
from tests.helpers import (
    LARGE_DATA_CONF,
    at,
    create_df,
    create_raw_data,
    rows_of,
    count_rows_read,
    session_settings,
)

SECONDS = 5_000


def create_timestamp_df(spark, count: int):
    return spark.range(count).select(from_epoch_seconds("id").alias("ts"))


def test_validation_scans_time_dimension_once_for_its_keys_and_once_for_all_foreign_keys(
    spark, warehouse
):
    # A synthetic user with one paid ride.
    day = at("2025-01-06")
    row = dict(
        user_id=1,
        route_id=1,
        ride_id="r",
        payment_id="p",
        start_time=day,
        created_at=day,
    )
    rows = [row | dict(landed_at=day, snapshot_ts=day)]
    load_warehouse(
        create_raw_data(
            spark,
            raw_users=rows,
            route_snapshots=rows,
            raw_rides=rows,
            raw_payments=rows,
        ),
        warehouse,
    )
    instants.append_instants(
        warehouse.dim_datetime, create_timestamp_df(spark, SECONDS)
    )
    with session_settings(spark, LARGE_DATA_CONF):
        assert count_rows_read(spark, warehouse.validate) // SECONDS == 2

    ((route_sk,),) = rows_of(warehouse.dim_route.read(), "route_sk")
    warehouse.fact_payment.replace(
        warehouse.fact_payment.read().withColumn("user_sk", lit(route_sk))
    )
    with pytest.raises(
        IntegrityError,
        match=r"^fact_payment foreign key to dim_user: 1 violation\(s\)$",
    ):
        warehouse.validate()


@pytest.mark.parametrize(
    ("changes", "fault"),
    [
        ({}, "primary key: 1 .* surrogate key: 1 "),
        ({"time_sk": "99"}, "primary key: 1 "),
        ({"ts": "ts + INTERVAL 0.5 SECOND"}, "surrogate key: 1 "),
        ({"time_sk": "99", "ts": "NULL"}, "not null: 1 "),
        ({"time_sk": "NULL", "ts": "ts + INTERVAL 1 HOUR"}, "not null: 1 "),
        (
            {"time_sk": "3600", "ts": "ts + INTERVAL 1 HOUR", "date": "NULL"},
            "not null: 1 ",
        ),
    ],
)
def test_each_dimension_constraint_violation_is_reported(
    spark, warehouse, changes, fault
):
    valid_df = instants.build_time_dimension(create_timestamp_df(spark, 3))
    # Build an extra row that deliberately violates a constraint.
    invalid_df = valid_df.filter("time_sk = 0").selectExpr(
        *(f"{changes.get(name, name)} AS {name}" for name in valid_df.columns)
    )
    with pytest.raises(IntegrityError, match=rf"^dim_datetime {fault}violation\(s\)$"):
        warehouse.publish_checked(
            warehouse.dim_datetime.draft(valid_df.union(invalid_df))
        )
    assert not warehouse.dim_datetime.exists()


@pytest.mark.parametrize("count", [0, 3])
def test_validation_accepts_empty_dimension_and_external_surrogate_keys(
    spark, warehouse, count
):
    dim_df = instants.build_time_dimension(
        create_timestamp_df(spark, count)
    ).withColumn("time_sk", col("time_sk") + 7)
    warehouse.publish_checked(warehouse.dim_datetime.draft(dim_df))
    assert rows_of(warehouse.dim_datetime.read()) == rows_of(dim_df)


def test_append_instants_materializes_only_timestamp_column(
    spark, warehouse, monkeypatch
):
    materialized_columns = []
    materialize = instants.materialize
    monkeypatch.setattr(
        instants,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    edge_cases = [
        None,
        at("1969-12-31 23:59:59.5"),
        at("2025-03-09 02:30"),
        at("2025-03-09 02:30"),
        at("1970-01-01"),
    ]
    first_df = create_timestamp_df(spark, 3)
    second_df = create_df(spark, "ts timestamp_ntz", [(ts,) for ts in edge_cases])
    for batch_df in (first_df, second_df):
        instants.append_instants(warehouse.dim_datetime, batch_df)
    assert rows_of(warehouse.dim_datetime.read()) == rows_of(
        instants.build_time_dimension(first_df.union(second_df))
    )
    assert materialized_columns == [["ts"]]
