-- The share of each route's rides that have an end.
SELECT
    route_id_nk, count(*) AS rides, count(end_ts) AS completed_rides,
    count(end_ts) / count(*) AS completion_rate,
    min(start_ts) FILTER (end_ts IS NULL) AS oldest_open_start
FROM fact_ride
GROUP BY ALL
