"""Feature definitions shared by the models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hour

from farelane.functions.timestamps import PEAK_HOURS, is_weekend

FEATURE_TYPES = {
    "route_id_nk": "bigint",
    "user_id_nk": "bigint",
    "vehicle_type": "string",
    "payment_method": "string",
    "weekday": "int",
    "is_weekend": "boolean",
    "hour": "int",
    "is_rush_hour": "boolean",
}


def with_time_of_day(df: DataFrame, ts_col: str) -> DataFrame:
    """Add ``is_weekend``, ``hour`` and ``is_rush_hour``. The rush-hour flag ignores the day of the week."""
    return df.withColumns(
        {
            "is_weekend": is_weekend(ts_col),
            "hour": hour(ts_col),
            "is_rush_hour": hour(ts_col).isin(*PEAK_HOURS),
        }
    )
