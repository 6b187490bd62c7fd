-- Users, riders, rides and revenue by city.
SELECT
    city, count(DISTINCT u.user_id_nk) AS registered_users, count(DISTINCT f.user_id_nk) AS riders,
    count(ride_id_nk) AS rides, sum(fare_amount)::DECIMAL(20, 2) AS revenue
FROM dim_user AS u
LEFT JOIN fact_ride AS f ON f.user_id_nk = u.user_id_nk
GROUP BY ALL
