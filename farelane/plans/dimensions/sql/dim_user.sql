-- The user dimension.
SELECT user_id AS user_id_nk, name, email, city, created_at FROM stg_users
