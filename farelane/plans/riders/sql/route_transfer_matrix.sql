-- Transfers between each ordered pair of routes.
SELECT
    previous_route_id AS from_route_id, route_id_nk AS to_route_id, count(*) AS transfers,
    count(DISTINCT user_id_nk) AS riders, avg(wait_sec) AS avg_wait_sec
FROM consecutive_rides
WHERE wait_sec BETWEEN 0 AND 1800 AND previous_route_id <> route_id_nk
GROUP BY ALL
