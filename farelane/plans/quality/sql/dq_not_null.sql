-- Nulls in each required column by day of arrival.
WITH checked (table_name, arrived_at, nulls) AS (
    SELECT 'raw_users', landed_at, MAP {'user_id': user_id IS NULL} FROM raw_users
    UNION ALL
    SELECT 'route_snapshots', snapshot_ts, MAP {'route_id': route_id IS NULL} FROM route_snapshots
    UNION ALL
    SELECT 'raw_vehicles', landed_at, MAP {'vehicle_id': vehicle_id IS NULL} FROM raw_vehicles
    UNION ALL
    SELECT 'raw_rides', landed_at, MAP {
        'ride_id': ride_id IS NULL, 'user_id': user_id IS NULL, 'route_id': route_id IS NULL,
        'start_time': start_time IS NULL
    } FROM raw_rides
    UNION ALL
    SELECT 'raw_payments', landed_at, MAP {
        'payment_id': payment_id IS NULL, 'user_id': user_id IS NULL, 'created_at': created_at IS NULL
    } FROM raw_payments
    UNION ALL
    SELECT 'vehicle_positions', received_at, MAP {
        'event_id': event_id IS NULL, 'vehicle_id': vehicle_id IS NULL, 'event_time': event_time IS NULL
    } FROM vehicle_positions
)
SELECT
    table_name, entry.key AS column_name, arrived_at::DATE AS arrival_date, count(*) AS row_count,
    count(*) FILTER (entry.value) AS null_rows
FROM (SELECT table_name, arrived_at, unnest(map_entries(nulls)) AS entry FROM checked)
GROUP BY ALL
