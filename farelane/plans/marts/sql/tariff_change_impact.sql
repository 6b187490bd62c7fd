-- A route's week before and week after each change of its fare.
SELECT
    h.route_id_nk, valid_from AS changed_at, previous_fare AS old_fare, base_fare AS new_fare,
    count(*) FILTER (start_ts < valid_from) AS rides_before,
    count(*) FILTER (start_ts >= valid_from) AS rides_after,
    (sum(fare_amount) FILTER (start_ts < valid_from))::DECIMAL(20, 2) AS revenue_before,
    (sum(fare_amount) FILTER (start_ts >= valid_from))::DECIMAL(20, 2) AS revenue_after
FROM mart_tariff_history AS h
LEFT JOIN fact_ride AS f
    ON f.route_id_nk = h.route_id_nk
    AND start_ts >= valid_from - INTERVAL 7 DAY AND start_ts < valid_from + INTERVAL 7 DAY
WHERE fare_change <> 0
GROUP BY ALL
