-- Every usable delivery of an archived position event, flat and typed.
SELECT
    event_id, vehicle_id, route_number, event_time,
    try_cast(coordinates.latitude::VARCHAR AS DECIMAL(9, 6)) AS latitude,
    try_cast(coordinates.longitude::VARCHAR AS DECIMAL(9, 6)) AS longitude,
    try_cast(speed_kmh::VARCHAR AS DECIMAL(6, 2)) AS speed_kmh,
    passengers_estimated, received_at
FROM vehicle_positions
WHERE event_id IS NOT NULL AND vehicle_id IS NOT NULL AND event_time IS NOT NULL
