-- Demand in and outside the rush hours, by kind of vehicle.
SELECT
    vehicle_type, isodow(start_ts) <= 5 AND hour(start_ts) IN (7, 8, 9, 17, 18, 19) AS is_peak,
    count(*) AS rides, count(DISTINCT user_id_nk) AS riders,
    sum(fare_amount)::DECIMAL(20, 2) AS revenue, avg(ride_duration_sec) AS avg_duration_sec
FROM fact_ride AS f
JOIN dim_route AS d ON d.route_id_nk = f.route_id_nk AND d.valid_from = f.route_valid_from
GROUP BY ALL
