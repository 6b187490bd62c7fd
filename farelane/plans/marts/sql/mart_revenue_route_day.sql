-- Rides and revenue by route and day.
SELECT
    route_id_nk, start_ts::DATE AS ride_date, count(*) AS rides,
    sum(fare_amount)::DECIMAL(20, 2) AS revenue
FROM fact_ride
GROUP BY ALL
