-- The latest complete state of each ride.
SELECT
    ride_id, user_id, route_id, vehicle_id, start_time, end_time, fare_amount,
    try_cast(
        date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time))
        AS INTEGER
    ) AS ride_duration_sec,
    end_time IS NOT NULL AS is_completed
FROM (
    SELECT * REPLACE (try_cast(fare_amount::VARCHAR AS DECIMAL(10, 2)) AS fare_amount) FROM raw_rides
)
WHERE ride_id IS NOT NULL AND user_id IS NOT NULL AND route_id IS NOT NULL AND start_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ride_id
    ORDER BY landed_at DESC, start_time, end_time, user_id, route_id, vehicle_id, fare_amount
) = 1
