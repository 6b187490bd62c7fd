"""Binary encoding of string IDs to reduce shuffle size, since 36-character UUIDs don't compress in a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    replace,
    substring,
    unhex,
    when,
)

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
# The 1-based start position and byte length of each group of hex digits.
_UUID_BYTE_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
# Pad all other IDs so they are always longer than a packed UUID.
_PADDING = bytes(_UUID_BYTES + 1)


def pack_id(col_name: str) -> Column:
    """Encode a lowercase UUID as 16 bytes and any other string as padded bytes. Distinct IDs never collide."""
    id_col = col(col_name)
    digits = replace(id_col, lit("-"))
    return when(id_col.rlike(_UUID_PATTERN), unhex(digits)).otherwise(
        concat(id_col.cast("binary"), lit(_PADDING))
    )


def unpack_id(col_name: str) -> Column:
    """Decode the output of ``pack_id`` back to the original string."""
    uuid = lower(
        concat_ws(
            "-", *(F.hex(substring(col_name, *group)) for group in _UUID_BYTE_GROUPS)
        )
    )
    unpadded_id = substring(col_name, 1, length(col_name) - len(_PADDING)).cast(
        "string"
    )
    return when(length(col_name) == _UUID_BYTES, uuid).otherwise(unpadded_id)
