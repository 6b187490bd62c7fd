-- What the three facts hold for each route version.
WITH facts AS (
    SELECT route_id_nk, route_valid_from AS valid_from, vehicle_id_nk, ride_id_nk, fare_amount, collected
    FROM fact_ride
    LEFT JOIN (
        SELECT ride_id_nk, sum(amount) AS collected FROM fact_payment WHERE status = 'success' GROUP BY ALL
    ) USING (ride_id_nk)
    UNION ALL BY NAME
    SELECT route_id_nk, route_valid_from AS valid_from, vehicle_id_nk, events_count AS events
    FROM fact_vehicle_movement
)
SELECT
    route_id_nk, valid_from, count(ride_id_nk) AS rides, sum(fare_amount)::DECIMAL(20, 2) AS fares_total,
    sum(collected)::DECIMAL(20, 2) AS collected_total, count(events) AS window_count,
    coalesce(sum(events), 0)::BIGINT AS events_count, count(DISTINCT vehicle_id_nk) AS vehicles
FROM dim_route
LEFT JOIN facts USING (route_id_nk, valid_from)
GROUP BY ALL
