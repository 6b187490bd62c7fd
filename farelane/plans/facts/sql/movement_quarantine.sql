-- Windows whose vehicle is unknown, or whose number no route had when they began.
WITH checked AS (
    SELECT
        *,
        vehicle_id IN (SELECT vehicle_id_nk FROM dim_vehicle) AS has_vehicle,
        EXISTS (
            SELECT 1 FROM dim_route AS d
            WHERE d.route_number = w.route_number AND valid_from <= window_start AND window_start < valid_to
        ) AS has_route
    FROM movement_5min AS w
)
SELECT
    * EXCLUDE (has_vehicle, has_route),
    CASE
        WHEN has_route THEN 'unknown_vehicle'
        WHEN has_vehicle THEN 'unknown_route'
        ELSE 'unknown_vehicle_and_route'
    END AS reason
FROM checked
WHERE NOT (has_vehicle AND has_route)
