-- Revenue under each route version.
SELECT
    d.route_id_nk, d.valid_from, d.base_fare, count(ride_id_nk) AS rides,
    count(fare_amount) AS priced_rides, sum(fare_amount)::DECIMAL(20, 2) AS revenue,
    avg(fare_amount)::DOUBLE AS revenue_per_ride
FROM dim_route AS d
LEFT JOIN fact_ride AS f ON f.route_id_nk = d.route_id_nk AND f.route_valid_from = d.valid_from
GROUP BY ALL
