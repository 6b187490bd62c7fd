-- All three facts by route and day.
WITH demand AS (
    SELECT route_id_nk, ride_date AS service_date, rides, revenue FROM mart_revenue_route_day
),
collected AS (
    SELECT route_id_nk, start_ts::DATE AS service_date, sum(amount)::DECIMAL(20, 2) AS collected_total
    FROM fact_ride
    JOIN fact_payment USING (ride_id_nk)
    WHERE status = 'success'
    GROUP BY ALL
),
movement AS (
    SELECT
        route_id_nk, window_start::DATE AS service_date, count(DISTINCT vehicle_id_nk) AS vehicles,
        sum(avg_speed_kmh * events_count)::DOUBLE
            / sum(events_count) FILTER (avg_speed_kmh IS NOT NULL) AS speed
    FROM fact_vehicle_movement
    GROUP BY ALL
)
SELECT
    route_id_nk, service_date, coalesce(rides, 0) AS rides, revenue AS fares_total, collected_total,
    coalesce(vehicles, 0) AS tracked_vehicles, speed AS avg_speed_kmh
FROM demand
LEFT JOIN collected USING (route_id_nk, service_date)
FULL JOIN movement USING (route_id_nk, service_date)
