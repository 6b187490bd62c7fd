-- How many raw rows arrived more than each wait after their event.
WITH delays AS (
    SELECT 'raw_rides' AS table_name, start_time AS happened, landed_at AS arrived FROM raw_rides
    UNION ALL SELECT 'raw_payments', created_at, landed_at FROM raw_payments
    UNION ALL SELECT 'vehicle_positions', event_time, received_at FROM vehicle_positions
),
waits AS (
    SELECT table_name, unnest([60, 600, 3600, 86400, 172800, 604800, 2419200]) AS wait_sec
    FROM (VALUES ('raw_rides'), ('raw_payments'), ('vehicle_positions')) AS sources (table_name)
)
SELECT
    table_name, wait_sec, count(*) FILTER (arrived > happened + to_seconds(wait_sec)) AS late_rows,
    count(happened) AS row_count, late_rows / nullif(row_count, 0) AS late_share
FROM waits
LEFT JOIN delays USING (table_name)
GROUP BY table_name, wait_sec
