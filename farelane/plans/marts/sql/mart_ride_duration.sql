-- Durations of each route's completed rides.
SELECT
    route_id_nk, count(*) AS completed_rides, avg(ride_duration_sec) AS avg_duration_sec,
    min(ride_duration_sec) AS min_duration_sec, max(ride_duration_sec) AS max_duration_sec,
    median(ride_duration_sec::DOUBLE) AS median_duration_sec
FROM fact_ride
WHERE ride_duration_sec IS NOT NULL
GROUP BY ALL
