"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

Spark's ``date_trunc`` and ``timestampdiff`` first convert a TIMESTAMP_NTZ to the session time zone,
which shifts timestamps that fall in a daylight-saving gap. Interval addition and subtraction do not,
so these helpers are built on those two operations.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofweek,
    expr,
    hour,
    pmod,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
)

from farelane.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400

EPOCH = datetime(1970, 1, 1)
_SECONDS_BEFORE_EPOCH = int((EPOCH - datetime.min).total_seconds())

# Spark numbers the days of the week from 1 (Sunday) to 7 (Saturday).
WEEKEND_DAYS = (1, 7)
# Weekday morning and evening peak hours.
PEAK_HOURS = (7, 8, 9, 17, 18, 19)


def utc_instant(value: datetime | str) -> datetime:
    """Convert an ISO string or datetime to a naive UTC datetime. Naive input is assumed to be UTC."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def run_instant(value: datetime | str | None = None) -> datetime:
    """Return the run timestamp (default: now) as a naive UTC datetime truncated to seconds."""
    return utc_instant(value or datetime.now(UTC)).replace(microsecond=0)


def instant(value: date) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``F.lit`` would interpret a datetime in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def seconds(num_seconds: int) -> Column:
    """Build an interval literal of ``num_seconds`` seconds."""
    return expr(f"INTERVAL '{num_seconds:d}' SECOND")


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Return Unix epoch seconds, rounded down. Counting from year 1 also floors pre-1970 values correctly."""
    return (as_column(ts) - instant(datetime.min)).cast(
        "bigint"
    ) - _SECONDS_BEFORE_EPOCH


def from_epoch_seconds(unix_seconds: ColumnOrName) -> Column:
    """Convert whole Unix epoch seconds to a TIMESTAMP_NTZ."""
    return instant(EPOCH) + as_column(unix_seconds).cast("interval second")


def floor_time(ts: ColumnOrName, step: int = 1) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned window of ``step`` seconds."""
    unix_seconds = epoch_seconds(ts)
    return from_epoch_seconds(
        unix_seconds if step == 1 else unix_seconds - pmod(unix_seconds, step)
    )


def descending_time_key(ts: ColumnOrName) -> Column:
    """Return a sort key that reverses the order of ``ts``, for use inside a struct."""
    return instant(EPOCH) - as_column(ts)


def to_timestamp_ltz(ts: ColumnOrName) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the TIMESTAMP_LTZ type that watermarks require."""
    return timestamp_seconds((as_column(ts) - instant(EPOCH)).cast("decimal(20,6)"))


def to_timestamp_ntz(ts: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_LTZ to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(ts), instant(EPOCH))


def day_of(ts: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(ts).cast("date")


def week_start(ts: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp's date."""
    return trunc(day_of(ts), "week")


def is_weekend(ts: ColumnOrName) -> Column:
    """Return whether a timestamp or date falls on a Saturday or Sunday."""
    return dayofweek(ts).isin(*WEEKEND_DAYS)


def is_peak(ts: ColumnOrName) -> Column:
    """Return whether a timestamp falls within weekday peak hours."""
    return ~is_weekend(ts) & hour(ts).isin(*PEAK_HOURS)


def is_valid_at(
    ts: ColumnOrName, start_col: str = "valid_from", end_col: str = "valid_to"
) -> Column:
    """Return whether ``ts`` falls in the half-open interval ``[start_col, end_col)``."""
    return (col(start_col) <= as_column(ts)) & (as_column(ts) < col(end_col))
