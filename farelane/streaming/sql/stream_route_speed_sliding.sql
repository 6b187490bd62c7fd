-- Each route number's speed in fifteen-minute windows that start every five.
SELECT
    route_number, window_start, count(*) AS events_count, avg(speed_kmh)::DOUBLE AS avg_speed_kmh,
    max(speed_kmh) AS max_speed_kmh
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM stg_vehicle_positions
)
WHERE route_number IS NOT NULL AND speed_kmh IS NOT NULL
GROUP BY ALL
