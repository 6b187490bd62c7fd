-- Distance, gaps and jumps of each vehicle and day.
WITH steps AS (
    SELECT
        vehicle_id, event_time::DATE AS service_date,
        date_diff('microsecond', lag(event_time) OVER track, event_time) / 1e6 AS seconds,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin((phi - lag(phi) OVER track) / 2), 2)
            + cos(phi) * cos(lag(phi) OVER track) * pow(sin((lam - lag(lam) OVER track) / 2), 2)
        ))) AS km
    FROM located_events
    WINDOW track AS (PARTITION BY vehicle_id, event_time::DATE ORDER BY event_time, event_id)
)
SELECT
    vehicle_id, service_date, count(*) AS located_events, count(*) FILTER (seconds > 300) AS gaps,
    count(*) FILTER (seconds > 0 AND seconds <= 300 AND km / seconds * 3600 > 150) AS jumps,
    coalesce(sum(km) FILTER (seconds > 0 AND seconds <= 300 AND km / seconds * 3600 <= 150), 0)
        AS distance_km
FROM steps
GROUP BY ALL
