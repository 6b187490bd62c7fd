-- The latest complete state of each payment.
SELECT payment_id, ride_id, user_id, amount, payment_method, status, created_at
FROM (SELECT * REPLACE (try_cast(amount::VARCHAR AS DECIMAL(10, 2)) AS amount) FROM raw_payments)
WHERE payment_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY landed_at DESC, ride_id, user_id, amount, payment_method, status, created_at
) = 1
