-- Each vehicle's last position that isn't dated after its arrival.
SELECT
    vehicle_id, event_time, received_at, event_id, route_number, latitude, longitude, speed_kmh,
    passengers_estimated, license_plate, capacity
FROM event_copies
LEFT JOIN dim_vehicle ON vehicle_id_nk = vehicle_id
WHERE event_time <= received_at
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id
    ORDER BY event_time DESC, received_at DESC, event_id DESC, route_number DESC, latitude DESC,
        longitude DESC, speed_kmh DESC, passengers_estimated DESC
) = 1
