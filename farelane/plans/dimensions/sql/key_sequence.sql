-- Serial keys in the order of first delivery, then of id.
WITH first_seen (dimension, natural_key, first_landed_at) AS (
    SELECT 'dim_user', user_id, min(landed_at) FROM raw_users GROUP BY user_id
    UNION ALL
    SELECT 'dim_vehicle', vehicle_id, min(landed_at) FROM raw_vehicles GROUP BY vehicle_id
)
SELECT
    *, row_number() OVER (PARTITION BY dimension ORDER BY first_landed_at, natural_key) AS surrogate_key
FROM first_seen
WHERE natural_key IS NOT NULL
