-- Each ride with the route of its user's ride before, and the seconds since that one ended.
SELECT
    *, lag(route_id_nk) OVER own AS previous_route_id,
    date_diff('second', lag(end_ts) OVER own, start_ts) AS wait_sec
FROM fact_ride
WINDOW own AS (PARTITION BY user_id_nk ORDER BY start_ts, ride_id_nk)
