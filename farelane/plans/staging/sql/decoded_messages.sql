-- Each message with its converted fields and whether it is accepted, incomplete or malformed.
WITH bodies AS (
    SELECT
        message_id, received_at,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM position_messages
),
converted AS (
    SELECT
        message_id,
        body IS NULL AS is_malformed,
        if(json_type(body, '$.event_id') IN ('OBJECT', 'ARRAY', 'BOOLEAN'), NULL, body ->> '$.event_id') AS event_id,
        try_cast(regexp_extract(body ->> '$.vehicle_id', '^\s*[-+]?\d+\s*$') AS BIGINT) AS vehicle_id,
        if(
            json_type(body, '$.route_number') IN ('OBJECT', 'ARRAY', 'BOOLEAN'), NULL, body ->> '$.route_number'
        ) AS route_number,
        try_strptime(
            regexp_extract(body ->> '$.event_time', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
            '%Y-%m-%dT%H:%M:%SZ'
        ) AS event_time,
        try_cast(body ->> '$.coordinates.latitude' AS DECIMAL(9, 6)) AS latitude,
        try_cast(body ->> '$.coordinates.longitude' AS DECIMAL(9, 6)) AS longitude,
        try_cast(body ->> '$.speed_kmh' AS DECIMAL(6, 2)) AS speed_kmh,
        try_cast(
            regexp_extract(body ->> '$.passengers_estimated', '^\s*[-+]?\d+\s*$') AS INTEGER
        ) AS passengers_estimated,
        received_at
    FROM bodies
)
SELECT
    * EXCLUDE (is_malformed),
    CASE
        WHEN is_malformed THEN 'malformed'
        WHEN event_id IS NULL OR vehicle_id IS NULL OR event_time IS NULL THEN 'incomplete'
        ELSE 'accepted'
    END AS outcome
FROM converted
