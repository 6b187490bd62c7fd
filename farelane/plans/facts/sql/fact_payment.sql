-- Staged payments of known users.
SELECT
    payment_id AS payment_id_nk, user_id AS user_id_nk, ride_id AS ride_id_nk,
    date_trunc('second', created_at) AS created_ts, amount, payment_method, status
FROM stg_payments
WHERE user_id IN (SELECT user_id_nk FROM dim_user)
