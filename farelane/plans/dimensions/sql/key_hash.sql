-- Keys from the first 15 hexadecimal digits of the natural key's MD5 digest.
WITH natural_keys (dimension, natural_key) AS (
    SELECT 'dim_user', user_id::VARCHAR FROM stg_users
    UNION SELECT 'dim_vehicle', vehicle_id::VARCHAR FROM stg_vehicles
    UNION SELECT 'dim_route', route_id_nk || '#' || floor(epoch(valid_from))::BIGINT FROM dim_route
)
SELECT *, count(*) OVER (PARTITION BY dimension, surrogate_key) > 1 AS collides
FROM (SELECT *, ('0x' || md5(natural_key)[:15])::BIGINT AS surrogate_key FROM natural_keys)
