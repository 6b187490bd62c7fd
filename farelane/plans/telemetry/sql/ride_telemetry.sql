-- The readings of each finished ride's vehicle during the ride.
SELECT
    ride_id_nk, vehicle_id_nk, count(event_id) AS events_count, avg(speed_kmh)::DOUBLE AS avg_speed_kmh,
    max(passengers_estimated) AS max_passengers
FROM fact_ride
LEFT JOIN stg_vehicle_positions ON vehicle_id = vehicle_id_nk AND event_time BETWEEN start_ts AND end_ts
WHERE vehicle_id_nk IS NOT NULL AND end_ts IS NOT NULL
GROUP BY ALL
