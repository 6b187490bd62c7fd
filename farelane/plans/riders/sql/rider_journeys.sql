-- Rides chained into journeys.
WITH numbered AS (
    SELECT
        *,
        sum(CASE WHEN wait_sec BETWEEN 0 AND 1800 THEN 0 ELSE 1 END)
            OVER (PARTITION BY user_id_nk ORDER BY start_ts, ride_id_nk) AS journey
    FROM consecutive_rides
)
SELECT
    first(ride_id_nk ORDER BY start_ts, ride_id_nk) AS first_ride_id, user_id_nk,
    min(start_ts) AS started_at, last(end_ts ORDER BY start_ts, ride_id_nk) AS ended_at,
    count(*) AS legs, first(route_id_nk ORDER BY start_ts, ride_id_nk) AS first_route_id,
    last(route_id_nk ORDER BY start_ts, ride_id_nk) AS last_route_id,
    sum(fare_amount)::DECIMAL(20, 2) AS fare_total
FROM numbered
GROUP BY user_id_nk, journey
