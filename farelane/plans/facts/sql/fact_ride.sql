-- Staged rides of known users, each on the route version valid at its start.
SELECT
    r.ride_id AS ride_id_nk, u.user_id_nk, d.route_id_nk, d.valid_from AS route_valid_from,
    v.vehicle_id_nk,
    date_trunc('second', r.start_time) AS start_ts, date_trunc('second', r.end_time) AS end_ts,
    r.fare_amount, r.ride_duration_sec, r.is_completed
FROM stg_rides AS r
JOIN dim_user AS u ON u.user_id_nk = r.user_id
JOIN dim_route AS d
    ON d.route_id_nk = r.route_id AND d.valid_from <= r.start_time AND r.start_time < d.valid_to
LEFT JOIN dim_vehicle AS v ON v.vehicle_id_nk = r.vehicle_id
