-- One profile per user.
WITH riding AS (
    SELECT
        user_id_nk, count(*) AS rides, min(start_ts) AS first_ride_ts, max(start_ts) AS last_ride_ts,
        first(route_id_nk ORDER BY route_rides DESC, route_id_nk) AS favourite_route_id,
        sum(fare_amount)::DECIMAL(20, 2) AS fares_total
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id_nk, route_id_nk) AS route_rides FROM fact_ride)
    GROUP BY ALL
),
paying AS (
    SELECT
        user_id_nk, (sum(amount) FILTER (status = 'success'))::DECIMAL(20, 2) AS paid_total,
        count(*) FILTER (status = 'failed') AS failed_payments
    FROM fact_payment
    GROUP BY ALL
)
SELECT
    user_id_nk, coalesce(rides, 0) AS rides, first_ride_ts, last_ride_ts, favourite_route_id,
    fares_total, paid_total, coalesce(failed_payments, 0) AS failed_payments
FROM dim_user
LEFT JOIN riding USING (user_id_nk)
LEFT JOIN paying USING (user_id_nk)
