-- The latest exported state of each vehicle.
SELECT vehicle_id, route_id, license_plate, capacity
FROM (SELECT * REPLACE (try_cast(capacity AS INTEGER) AS capacity) FROM raw_vehicles)
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id ORDER BY landed_at DESC, route_id, license_plate, capacity
) = 1
