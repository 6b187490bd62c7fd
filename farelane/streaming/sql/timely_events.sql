-- Each event once in each of its windows. Left out are those dated after their arrival, and those whose window
-- the events of an earlier fortnight have closed.
WITH usable AS (
    SELECT *, floor(epoch(date_trunc('second', received_at)) / (14 * 86400))::BIGINT AS slice
    FROM event_copies
    WHERE event_time <= received_at
),
clocks AS (
    SELECT slice, max(max(event_time)) OVER (ORDER BY slice ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS clock
    FROM usable
    GROUP BY slice
)
SELECT * EXCLUDE (slice, clock)
FROM usable
JOIN clocks USING (slice)
WHERE clock IS NULL OR time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 15 MINUTE > clock
QUALIFY row_number() OVER (
    PARTITION BY event_id, vehicle_id, route_number, time_bucket(INTERVAL 5 MINUTE, event_time)
    ORDER BY received_at, speed_kmh, passengers_estimated
) = 1
