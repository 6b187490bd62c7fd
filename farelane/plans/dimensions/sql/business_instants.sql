-- The times of sign-ups, rides and payments.
SELECT created_at AS moment FROM stg_users
UNION ALL SELECT start_time FROM stg_rides
UNION ALL SELECT end_time FROM stg_rides
UNION ALL SELECT created_at FROM stg_payments
