-- The first received copy of each archived event.
SELECT *
FROM event_copies
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at, vehicle_id, route_number, event_time, latitude, longitude, speed_kmh,
        passengers_estimated
) = 1
