-- For each route and day, the boarding after which most rides were under way; the first of equal ones.
WITH boardings AS (
    SELECT
        route_id_nk, start_ts,
        CASE WHEN end_ts > start_ts THEN (
            SELECT count(*) FROM fact_ride AS other
            WHERE other.route_id_nk = r.route_id_nk
                AND other.start_ts <= r.start_ts AND r.start_ts < other.end_ts
        ) END AS onboard
    FROM fact_ride AS r
)
SELECT
    route_id_nk, start_ts::DATE AS ride_date, count(*) AS rides, count(*) - count(onboard) AS unplaced_rides,
    max(onboard) AS peak_onboard,
    first(start_ts ORDER BY onboard DESC, start_ts) FILTER (onboard IS NOT NULL) AS peak_at
FROM boardings
GROUP BY ALL
