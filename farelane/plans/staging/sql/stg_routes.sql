-- Each route once per snapshot. Fares go through text so that their shortest form is what is rounded.
SELECT snapshot_ts, route_id, route_number, vehicle_type, base_fare
FROM (
    SELECT * REPLACE (try_cast(base_fare::VARCHAR AS DECIMAL(10, 2)) AS base_fare)
    FROM route_snapshots
)
WHERE route_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_ts, route_id ORDER BY route_number, vehicle_type, base_fare
) = 1
