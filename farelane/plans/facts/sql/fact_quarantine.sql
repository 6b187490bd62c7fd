-- Staged rides and payments that are not in their fact, and why.
SELECT
    'fact_ride' AS fact_name, ride_id AS natural_key, user_id, route_id, start_time AS occurred_at,
    CASE
        WHEN u.user_id_nk IS NOT NULL THEN 'unknown_route'
        WHEN d.route_id_nk IS NOT NULL THEN 'unknown_user'
        ELSE 'unknown_user_and_route'
    END AS reason
FROM stg_rides AS r
LEFT JOIN dim_user AS u ON u.user_id_nk = r.user_id
LEFT JOIN dim_route AS d
    ON d.route_id_nk = r.route_id AND d.valid_from <= r.start_time AND r.start_time < d.valid_to
WHERE ride_id NOT IN (SELECT ride_id_nk FROM fact_ride)
UNION ALL
SELECT 'fact_payment', payment_id, user_id, NULL, created_at, 'unknown_user'
FROM stg_payments
WHERE payment_id NOT IN (SELECT payment_id_nk FROM fact_payment)
