-- Distinct riders in the 1, 7 and 28 days that end with each day that has a ride.
WITH riding AS (
    SELECT user_id_nk, start_ts::DATE AS day, min(day) OVER (PARTITION BY user_id_nk) AS first_day
    FROM fact_ride
)
SELECT
    ride_date,
    count(DISTINCT user_id_nk) FILTER (day = ride_date) AS riders_1d,
    count(DISTINCT user_id_nk) FILTER (day > ride_date - 7) AS riders_7d,
    count(DISTINCT user_id_nk) AS riders_28d,
    count(DISTINCT user_id_nk) FILTER (first_day = ride_date) AS new_riders
FROM (SELECT DISTINCT day AS ride_date FROM riding)
JOIN riding ON day BETWEEN ride_date - 27 AND ride_date
GROUP BY ride_date
