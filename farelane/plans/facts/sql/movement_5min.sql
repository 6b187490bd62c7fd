-- Five-minute figures. Means are worked out in whole hundredths, so that halves are rounded exactly.
WITH totals AS (
    SELECT
        vehicle_id, route_number, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
        (sum(speed_kmh) * 100)::HUGEINT AS speed, count(speed_kmh) AS speeds,
        sum(passengers_estimated) * 100 AS riders, count(passengers_estimated) AS estimates,
        max(speed_kmh) AS max_speed_kmh, count(*)::INTEGER AS events_count
    FROM stg_vehicle_positions
    GROUP BY ALL
)
SELECT
    vehicle_id, route_number, window_start,
    ((sign(speed) * ((2 * abs(speed) + speeds) // (2 * speeds)))::BIGINT * 0.01)::DECIMAL(6, 2)
        AS avg_speed_kmh,
    max_speed_kmh,
    try_cast(
        (sign(riders) * ((2 * abs(riders) + estimates) // (2 * estimates)))::BIGINT * 0.01
        AS DECIMAL(10, 2)
    ) AS avg_passengers_estimated,
    events_count
FROM totals
