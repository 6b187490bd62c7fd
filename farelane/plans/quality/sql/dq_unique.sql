-- Natural keys in more than one raw row, and how many different rows they have.
WITH keyed (table_name, key_value, snapshot_ts, row_count, variants) AS (
    SELECT 'raw_users', user_id::VARCHAR, NULL::TIMESTAMP, count(*),
        count(DISTINCT (name, email, city, created_at))
    FROM raw_users GROUP BY user_id
    UNION ALL
    SELECT 'route_snapshots', route_id::VARCHAR, snapshot_ts, count(*),
        count(DISTINCT (route_number, vehicle_type, base_fare))
    FROM route_snapshots GROUP BY route_id, snapshot_ts
    UNION ALL
    SELECT 'raw_vehicles', vehicle_id::VARCHAR, NULL, count(*),
        count(DISTINCT (route_id, license_plate, capacity))
    FROM raw_vehicles GROUP BY vehicle_id
    UNION ALL
    SELECT 'raw_rides', ride_id, NULL, count(*),
        count(DISTINCT (user_id, route_id, vehicle_id, start_time, end_time, fare_amount))
    FROM raw_rides GROUP BY ride_id
    UNION ALL
    SELECT 'raw_payments', payment_id, NULL, count(*),
        count(DISTINCT (ride_id, user_id, amount, payment_method, status, created_at))
    FROM raw_payments GROUP BY payment_id
    UNION ALL
    SELECT 'vehicle_positions', event_id, NULL, count(*),
        count(DISTINCT (vehicle_id, route_number, event_time, coordinates, speed_kmh, passengers_estimated))
    FROM vehicle_positions GROUP BY event_id
)
SELECT * FROM keyed WHERE key_value IS NOT NULL AND row_count > 1
