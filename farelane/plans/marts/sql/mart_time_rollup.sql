-- Rides, riders and revenue from hours up to a grand total.
WITH dated AS (
    SELECT
        year(start_ts)::INTEGER AS year, month(start_ts)::INTEGER AS month,
        day(start_ts)::INTEGER AS day, hour(start_ts)::INTEGER AS hour, user_id_nk, fare_amount
    FROM fact_ride
)
SELECT
    CASE
        WHEN hour IS NOT NULL THEN 'hour'
        WHEN day IS NOT NULL THEN 'day'
        WHEN month IS NOT NULL THEN 'month'
        WHEN year IS NOT NULL THEN 'year'
        ELSE 'total'
    END AS grain,
    year, month, day, hour, count(*) AS rides, count(DISTINCT user_id_nk) AS riders,
    sum(fare_amount)::DECIMAL(20, 2) AS revenue
FROM dated
GROUP BY ROLLUP (year, month, day, hour)
