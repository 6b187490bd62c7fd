-- Ids that staged rows point at but that don't exist.
WITH missing (relationship, missing_key) AS (
    SELECT 'ride_user', user_id::VARCHAR FROM stg_rides ANTI JOIN stg_users USING (user_id)
    UNION ALL SELECT 'ride_route', route_id::VARCHAR FROM stg_rides ANTI JOIN route_snapshots USING (route_id)
    UNION ALL
    SELECT 'ride_vehicle', vehicle_id::VARCHAR FROM stg_rides ANTI JOIN stg_vehicles USING (vehicle_id)
    UNION ALL SELECT 'payment_user', user_id::VARCHAR FROM stg_payments ANTI JOIN stg_users USING (user_id)
    UNION ALL SELECT 'payment_ride', ride_id FROM stg_payments ANTI JOIN stg_rides USING (ride_id)
    UNION ALL
    SELECT 'vehicle_route', route_id::VARCHAR FROM stg_vehicles ANTI JOIN route_snapshots USING (route_id)
    UNION ALL
    SELECT 'position_vehicle', vehicle_id::VARCHAR
    FROM stg_vehicle_positions ANTI JOIN stg_vehicles USING (vehicle_id)
)
SELECT *, count(*) AS referring_rows FROM missing WHERE missing_key IS NOT NULL GROUP BY ALL
