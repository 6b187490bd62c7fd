-- What became of the raw rows of each staging table.
WITH counted (table_name, raw_rows, complete_rows, staged_rows) AS (
    SELECT 'stg_users', count(*), count(user_id), (SELECT count(*) FROM stg_users) FROM raw_users
    UNION ALL
    SELECT 'stg_routes', count(*), count(route_id), (SELECT count(*) FROM stg_routes)
    FROM route_snapshots
    UNION ALL
    SELECT 'stg_vehicles', count(*), count(vehicle_id), (SELECT count(*) FROM stg_vehicles)
    FROM raw_vehicles
    UNION ALL
    SELECT
        'stg_rides', count(*),
        count(ride_id) FILTER (user_id IS NOT NULL AND route_id IS NOT NULL AND start_time IS NOT NULL),
        (SELECT count(*) FROM stg_rides)
    FROM raw_rides
    UNION ALL
    SELECT
        'stg_payments', count(*),
        count(payment_id) FILTER (user_id IS NOT NULL AND created_at IS NOT NULL),
        (SELECT count(*) FROM stg_payments)
    FROM raw_payments
    UNION ALL
    SELECT
        'stg_vehicle_positions', count(*), (SELECT count(*) FROM event_copies),
        (SELECT count(*) FROM stg_vehicle_positions)
    FROM vehicle_positions
)
SELECT
    table_name, raw_rows,
    raw_rows - complete_rows AS incomplete_rows,
    complete_rows - staged_rows AS duplicate_rows,
    staged_rows
FROM counted
