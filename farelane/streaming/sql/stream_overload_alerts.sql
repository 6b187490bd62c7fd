-- The five-minute windows in which a vehicle reported more passengers than places.
SELECT
    vehicle_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, capacity,
    min(event_time) AS first_overload_at, max(passengers_estimated) AS peak_passengers
FROM event_copies
JOIN dim_vehicle ON vehicle_id_nk = vehicle_id
WHERE capacity > 0 AND passengers_estimated > capacity
GROUP BY ALL
