-- Rides charged something other than their tariff.
SELECT
    ride_id_nk, f.route_id_nk, start_ts, fare_amount, base_fare,
    (fare_amount - base_fare)::DECIMAL(20, 2) AS difference,
    coalesce(fare_amount = previous_fare, false) AS charged_previous_tariff
FROM fact_ride AS f
JOIN mart_tariff_history AS h ON h.route_id_nk = f.route_id_nk AND h.valid_from = f.route_valid_from
WHERE fare_amount <> base_fare
