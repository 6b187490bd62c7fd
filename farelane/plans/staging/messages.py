"""Decode the position topic's JSON messages, with the same logic for batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    when,
    xxhash64,
)

from farelane.functions.timestamps import day_of
from farelane.plans.staging.cleaning import (
    EVENT_ATTRIBUTES,
    deduplicate_events,
    flatten_events,
    is_complete,
)
from farelane.sources.raw import POSITIONS

PAYLOAD_SCHEMA = """struct<event_id string, vehicle_id bigint, route_number string, event_time string,
    coordinates struct<latitude double, longitude double>, speed_kmh double, passengers_estimated int>"""
# All-string fallback for the few payloads that fail typed parsing, so one bad field can't invalidate the rest.
_PAYLOAD_STRING_SCHEMA = """struct<event_id string, vehicle_id string, route_number string, event_time string,
    coordinates string, speed_kmh string, passengers_estimated string>"""
_COORDINATES_STRING_SCHEMA = "latitude string, longitude string"

# Spark's JSON reader is lenient by default; these options enforce standard JSON.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_NUMBER_PATTERN = r"\A\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*\z"
_UTC_TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z\z"


def _with_parsed_json(
    messages: DataFrame, output_column: str, payload: Column, schema: str
) -> DataFrame:
    """Parse a payload into a struct column; null unless it is exactly one JSON object matching the schema.

    ``from_json`` alone ignores text after the first value, so the payload is wrapped in an envelope
    that ends with its checksum. Reading the checksum back confirms that the whole payload was parsed.
    """
    checksum = xxhash64(payload)
    parsed = col(output_column)
    envelope = concat(
        lit('{"items":['), payload, lit('],"seal":'), checksum.cast("string"), lit("}")
    )
    parse_expr = from_json(
        envelope,
        f"items array<{schema}>, seal bigint, unparsed string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (
        parsed["unparsed"].isNull()
        & (parsed["seal"] == checksum)
        & (size(parsed["items"]) == 1)
    )
    return messages.withColumn(output_column, parse_expr).withColumn(
        output_column, when(is_valid, get(parsed["items"], 0))
    )


def _parse_number(column: str) -> Column:
    return when(col(column).rlike(_NUMBER_PATTERN), col(column).try_cast("double"))


def _is_json_string(field: str) -> Column:
    """Check whether a payload field is a JSON string. Uses variant, as a string schema accepts any type."""
    return schema_of_variant(
        from_json("payload", f"{field} variant")[field]
    ).eqNullSafe("STRING")


def _parse_text_field(field: str) -> Column:
    """Return a text field, or null for an object, array or boolean. Only ambiguous values are reparsed."""
    value = col(field)
    is_ambiguous = (
        value.startswith("{") | value.startswith("[") | value.isin("true", "false")
    )
    return when(~is_ambiguous, value).when(
        is_ambiguous, when(_is_json_string(field), value)
    )


def _with_parsed_event(messages: DataFrame) -> DataFrame:
    """Add the parsed ``event`` struct, or null for a malformed payload. Unparseable fields become null."""
    with_typed = _with_parsed_json(messages, "typed", col("payload"), PAYLOAD_SCHEMA)
    with_fallback = _with_parsed_json(
        with_typed,
        "text",
        when(isnull("typed"), col("payload")),
        _PAYLOAD_STRING_SCHEMA,
    )
    fallback_event = struct(
        "text.event_id",
        col("text.vehicle_id").try_cast("bigint"),
        "text.route_number",
        "text.event_time",
        struct(_parse_number("place.latitude"), _parse_number("place.longitude")),
        _parse_number("text.speed_kmh"),
        col("text.passengers_estimated").try_cast("int"),
    ).cast(PAYLOAD_SCHEMA)
    coordinates = when(
        isnotnull("text.coordinates") & ~_is_json_string("coordinates"),
        col("text.coordinates"),
    )
    with_coordinates = with_fallback.withColumn(
        "place",
        from_json(coordinates, _COORDINATES_STRING_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    return with_coordinates.withColumn(
        "event", when(isnotnull("text"), fallback_event).otherwise(col("typed"))
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into a flattened event, ``message_id``, ``outcome`` and, if rejected, ``payload``.

    The outcome is 'malformed' unless the payload is exactly one JSON object, 'incomplete' if a
    required field is missing or unparseable, and otherwise 'accepted'. Numbers may be quoted.
    """
    # The explode blocks predicate pushdown, which would duplicate the parsing expression in every filter.
    parsed = _with_parsed_event(messages).select(
        *messages.columns, explode(array("event")).alias("event")
    )
    events = parsed.select("*", "event.*").withColumns(
        {
            "event_id": _parse_text_field("event_id"),
            "route_number": _parse_text_field("route_number"),
            "event_time": regexp_extract(
                "event_time", _UTC_TIMESTAMP_PATTERN, 1
            ).try_cast("timestamp_ntz"),
        }
    )
    is_accepted = is_complete(POSITIONS)
    outcome = (
        when(isnull("event"), "malformed")
        .when(is_accepted, "accepted")
        .otherwise("incomplete")
    )
    with_outcome = events.withColumns(
        {"outcome": outcome, "payload": when(~is_accepted, col("payload"))}
    )
    return flatten_events(with_outcome, "message_id", "outcome", "payload")


def filter_accepted_messages(decoded: DataFrame) -> DataFrame:
    """Return the accepted messages, which may contain duplicate events."""
    return decoded.filter("outcome = 'accepted'").drop("payload")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages, with their payload and the rejection reason in ``outcome``."""
    return decoded.filter("outcome != 'accepted'").select(
        "message_id",
        "received_at",
        "payload",
        "outcome",
        day_of("received_at").alias("received_date"),
    )


def extract_event_records(decoded: DataFrame) -> DataFrame:
    """Project accepted messages to the staged event schema, without deduplicating."""
    return filter_accepted_messages(decoded).select(
        "event_id", *EVENT_ATTRIBUTES, "received_at"
    )


def stage_messages(decoded: DataFrame) -> DataFrame:
    """Return the deduplicated events from the decoded messages."""
    return deduplicate_events(extract_event_records(decoded))
