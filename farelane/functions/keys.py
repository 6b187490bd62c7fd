"""Deterministic surrogate keys derived only from natural keys.

These keys need no shared sequence and are stable across runs, so a full refresh of a dimension
preserves the foreign keys in fact tables, and a failed run can safely be retried.
"""

from pyspark.sql import Column
from pyspark.sql.functions import conv, md5, substring, xxhash64

from farelane.functions.columns import ColumnOrName, as_column
from farelane.functions.timestamps import epoch_seconds


def entity_key(natural_id: ColumnOrName) -> Column:
    """Return a user or vehicle surrogate key. XXH64 is bijective on 64-bit integers, so keys cannot collide."""
    return xxhash64(as_column(natural_id).cast("bigint"))


def version_key(natural_id: ColumnOrName, valid_from: ColumnOrName) -> Column:
    """Return the surrogate key of an SCD Type 2 version. Loads validate uniqueness before publishing."""
    return xxhash64(natural_id, valid_from)


def time_key(ts: ColumnOrName) -> Column:
    """Return the time key in epoch seconds. Fact loads compute it instead of joining the time dimension."""
    return epoch_seconds(ts)


def portable_key(natural_key: ColumnOrName) -> Column:
    """Return the first 60 bits of a string's MD5 digest, a key that any SQL database can reproduce."""
    return conv(substring(md5(natural_key), 1, 15), 16, 10).cast("bigint")
