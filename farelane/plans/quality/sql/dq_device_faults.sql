-- Impossible readings per vehicle and day of arrival.
WITH checked AS (
    SELECT
        vehicle_id, received_at::DATE AS received_date,
        event_id NOT IN (SELECT event_id FROM located_events) AS is_lost,
        speed_kmh < 0 OR speed_kmh > 150 AS is_racing,
        passengers_estimated < 0 AS is_negative,
        event_time > received_at AS is_ahead,
        event_time < received_at - INTERVAL 30 DAY AS is_reset
    FROM stg_vehicle_positions
)
SELECT
    vehicle_id, received_date, count(*) AS events_count,
    count(*) FILTER (is_lost) AS without_position, count(*) FILTER (is_racing) AS impossible_speed,
    count(*) FILTER (is_negative) AS negative_passengers, count(*) FILTER (is_ahead) AS clock_ahead,
    count(*) FILTER (is_reset) AS clock_reset,
    count(*) FILTER (is_lost OR is_racing OR is_negative OR is_ahead OR is_reset) / count(*) AS faulty_share
FROM checked
GROUP BY vehicle_id, received_date
HAVING faulty_share > 0
