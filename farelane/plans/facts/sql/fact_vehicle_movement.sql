-- Windows of known vehicles, each on the least route that had its number when it began.
SELECT
    w.vehicle_id AS vehicle_id_nk, d.route_id_nk, w.window_start, d.valid_from AS route_valid_from,
    w.avg_speed_kmh, w.max_speed_kmh, w.avg_passengers_estimated, w.events_count
FROM movement_5min AS w
JOIN dim_route AS d
    ON d.route_number = w.route_number AND d.valid_from <= w.window_start AND w.window_start < d.valid_to
WHERE w.vehicle_id IN (SELECT vehicle_id_nk FROM dim_vehicle)
QUALIFY row_number() OVER (
    PARTITION BY w.vehicle_id, w.route_number, w.window_start ORDER BY d.route_id_nk
) = 1
