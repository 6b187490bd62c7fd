"""Data-quality queries that run directly on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.joins import union_all
from farelane.plans.quality import consistency, devices, history, raw_tables
from farelane.plans.star import Star
from farelane.sources.raw import ENTITY_TABLES, RawData


def dq_unique(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate natural keys in each raw table, whether the rows are repeated or conflicting."""
    raw = RawData.from_folder(spark, source)
    return union_all(
        *(
            raw_tables.find_duplicate_natural_keys(table, raw[table])
            for table in ENTITY_TABLES
        )
    )


def dq_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Count missing values per day in the required columns of each raw table."""
    raw = RawData.from_folder(spark, source)
    return union_all(
        *(
            raw_tables.count_missing_values_by_day(table, raw[table])
            for table in ENTITY_TABLES
        )
    )


def dq_enum(spark: SparkSession, source: str) -> DataFrame:
    """Find vehicle types, payment methods and statuses outside their allowed values."""
    raw = RawData.from_folder(spark, source)
    enum_tables = raw_tables.ALLOWED_VALUES
    return union_all(
        *(raw_tables.find_disallowed_values(table, raw[table]) for table in enum_tables)
    )


def dq_arrival_delay(spark: SparkSession, source: str) -> DataFrame:
    """Count late-arriving rides, payments and positions by delay threshold (minute, hour, day, etc.)."""
    raw = RawData.from_folder(spark, source)
    return union_all(
        *(
            raw_tables.count_late_arrivals(table, raw[table])
            for table in raw_tables.EVENT_TIME_COLUMNS
        )
    )


def dq_device_faults(spark: SparkSession, source: str) -> DataFrame:
    """Count invalid positions, speeds, passenger counts and timestamps per vehicle and day."""
    return devices.count_device_faults(Star.from_folder(spark, source).stg_positions)


def dq_fk(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign keys that reference missing users, routes, vehicles or rides."""
    star = Star.from_folder(spark, source)
    return consistency.find_orphaned_foreign_keys(
        users=star.stg_users,
        routes=star.stg_routes,
        vehicles=star.stg_vehicles,
        rides=star.stg_rides,
        payments=star.stg_payments,
        positions=star.stg_positions,
    )


def dq_email_unique(spark: SparkSession, source: str) -> DataFrame:
    """Find email addresses shared by multiple users."""
    return consistency.find_duplicate_emails(Star.from_folder(spark, source).dim_user)


def dq_ride_timing(spark: SparkSession, source: str) -> DataFrame:
    """Find rides that end before they start, precede sign-up, or overlap an earlier ride by the same user."""
    star = Star.from_folder(spark, source)
    return consistency.find_invalid_ride_times(star.stg_rides, star.dim_user)


def dq_vehicle_route_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Find vehicles whose position events report a route other than their assigned one."""
    star = Star.from_folder(spark, source)
    return consistency.find_vehicle_route_mismatches(
        star.fact_movement, star.dim_vehicle
    )


def dq_route_number_clash(spark: SparkSession, source: str) -> DataFrame:
    """Find periods in which two routes share a route number, making their events ambiguous."""
    return history.find_route_number_conflicts(
        Star.from_folder(spark, source).dim_route
    )
