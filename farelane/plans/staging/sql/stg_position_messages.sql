-- The first received copy of each event in the accepted messages.
SELECT * EXCLUDE (message_id, outcome)
FROM decoded_messages
WHERE outcome = 'accepted'
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at, vehicle_id, route_number, event_time, latitude, longitude, speed_kmh,
        passengers_estimated
) = 1
