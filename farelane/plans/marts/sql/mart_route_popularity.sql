-- All routes ranked by rides.
WITH traffic AS (
    SELECT
        route_id_nk, route_number, vehicle_type, count(ride_id_nk) AS rides,
        count(DISTINCT user_id_nk) AS riders
    FROM dim_route
    LEFT JOIN fact_ride USING (route_id_nk)
    WHERE is_current
    GROUP BY ALL
)
SELECT
    *, rides / nullif(sum(rides) OVER (), 0) AS ride_share,
    rank() OVER (ORDER BY rides DESC) AS popularity_rank
FROM traffic
