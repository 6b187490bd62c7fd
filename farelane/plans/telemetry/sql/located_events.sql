-- The staged events with a usable position.
SELECT *, radians(latitude::DOUBLE) AS phi, radians(longitude::DOUBLE) AS lam
FROM stg_vehicle_positions
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)
