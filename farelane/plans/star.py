"""The star schema used by reports: read from a stored warehouse, or derived from raw data on the fly."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farelane.plans import warehouse as tables
from farelane.plans.dimensions.entities import (
    build_user_dimension,
    build_vehicle_dimension,
)
from farelane.plans.dimensions.routes import build_route_dimension
from farelane.plans.facts.movement import (
    link_windows,
    build_movement_fact,
    aggregate_movement_windows,
)
from farelane.plans.facts.payments import link_payments
from farelane.plans.facts.rides import link_rides
from farelane.plans.facts.transactions import PAYMENT_FACT, RIDE_FACT
from farelane.plans.staging import cleaning
from farelane.plans.warehouse import Warehouse
from farelane.sources.raw import (
    PAYMENTS,
    POSITIONS,
    RIDES,
    ROUTES,
    USERS,
    VEHICLES,
    RawData,
)


class Star:
    """Staging tables, dimensions and facts derived from raw data as lazily evaluated DataFrames.

    A report built on them is a single Spark query, so only the columns it uses are read and shuffled.
    """

    def __init__(self, raw: RawData):
        self.raw = raw

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(RawData.from_folder(spark, folder))

    @cached_property
    def stg_users(self) -> DataFrame:
        return cleaning.stage_users(self.raw[USERS])

    @cached_property
    def stg_vehicles(self) -> DataFrame:
        return cleaning.stage_vehicles(self.raw[VEHICLES])

    @cached_property
    def stg_routes(self) -> DataFrame:
        return cleaning.stage_routes(self.raw[ROUTES])

    @cached_property
    def stg_rides(self) -> DataFrame:
        return cleaning.stage_rides(self.raw[RIDES])

    @cached_property
    def stg_payments(self) -> DataFrame:
        return cleaning.stage_payments(self.raw[PAYMENTS])

    @cached_property
    def stg_positions(self) -> DataFrame:
        return cleaning.stage_positions(self.raw[POSITIONS])

    @cached_property
    def dim_user(self) -> DataFrame:
        return build_user_dimension(self.stg_users)

    @cached_property
    def dim_vehicle(self) -> DataFrame:
        return build_vehicle_dimension(self.stg_vehicles)

    @cached_property
    def dim_route(self) -> DataFrame:
        return build_route_dimension(self.stg_routes)

    @cached_property
    def linked_rides(self) -> DataFrame:
        return link_rides(
            self.stg_rides, self.dim_user, self.dim_route, self.dim_vehicle
        )

    @cached_property
    def linked_rides_without_vehicles(self) -> DataFrame:
        return link_rides(self.stg_rides, self.dim_user, self.dim_route, None)

    @cached_property
    def linked_payments(self) -> DataFrame:
        return link_payments(self.stg_payments, self.dim_user)

    @cached_property
    def linked_windows(self) -> DataFrame:
        return link_windows(
            aggregate_movement_windows(self.stg_positions),
            self.dim_vehicle,
            self.dim_route,
        )

    @cached_property
    def fact_ride(self) -> DataFrame:
        return RIDE_FACT.accepted(self.linked_rides)

    @cached_property
    def rides(self) -> DataFrame:
        """The ride fact without its vehicle columns."""
        return RIDE_FACT.accepted(self.linked_rides_without_vehicles).drop(
            "vehicle_sk", "vehicle_id_nk"
        )

    @cached_property
    def fact_payment(self) -> DataFrame:
        return PAYMENT_FACT.accepted(self.linked_payments)

    @cached_property
    def fact_movement(self) -> DataFrame:
        return build_movement_fact(self.linked_windows)


class StoredStarSchema:
    """A warehouse's dimensions, facts and position events, with the same attribute names as ``Star``.

    Accessing a table that was never loaded raises LookupError.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    dim_user = cached_property(lambda self: self.warehouse.loaded(tables.DIM_USER))
    dim_vehicle = cached_property(
        lambda self: self.warehouse.loaded(tables.DIM_VEHICLE)
    )
    dim_route = cached_property(lambda self: self.warehouse.loaded(tables.DIM_ROUTE))
    fact_ride = cached_property(lambda self: self.warehouse.loaded(tables.FACT_RIDE))
    rides = cached_property(lambda self: self.fact_ride)
    fact_payment = cached_property(
        lambda self: self.warehouse.loaded(tables.FACT_PAYMENT)
    )
    fact_movement = cached_property(
        lambda self: self.warehouse.loaded(tables.FACT_VEHICLE_MOVEMENT)
    )
    stg_positions = cached_property(
        lambda self: self.warehouse.loaded(tables.POSITION_EVENTS)
    )


def open_star_schema(spark: SparkSession, source: str) -> Star | StoredStarSchema:
    """Return the star schema for a location that contains either a warehouse or raw tables.

    Reading a warehouse skips the cleaning and dimension lookups that dominate a report's cost on raw tables.
    """
    warehouse = Warehouse(spark, source)
    return (
        StoredStarSchema(warehouse)
        if warehouse.dim_route.exists()
        else Star.from_folder(spark, source)
    )
