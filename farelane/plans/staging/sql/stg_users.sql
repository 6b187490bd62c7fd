-- The latest exported state of each user.
SELECT user_id, name, email, city, created_at
FROM raw_users
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY landed_at DESC, name, email, city, created_at
) = 1
