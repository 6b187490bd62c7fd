-- The correlation of mean delay and speed over routes' hours, by kind of vehicle.
WITH delays AS (
    SELECT
        route_id_nk, hour(start_ts) AS hour, count(*) AS rides,
        sum(ride_duration_sec - median_duration_sec) / count(*) AS delay
    FROM fact_ride
    JOIN mart_ride_duration USING (route_id_nk)
    WHERE ride_duration_sec IS NOT NULL
    GROUP BY ALL
)
SELECT
    vehicle_type, count(*) AS cells, sum(rides)::BIGINT AS rides,
    CASE WHEN count(DISTINCT delay) > 1 AND count(DISTINCT avg_speed_kmh) > 1
        THEN corr(delay, avg_speed_kmh)
    END AS delay_speed_corr
FROM delays
JOIN mart_speed_route_hour USING (route_id_nk, hour)
JOIN dim_route USING (route_id_nk)
WHERE is_current AND avg_speed_kmh IS NOT NULL
GROUP BY vehicle_type
