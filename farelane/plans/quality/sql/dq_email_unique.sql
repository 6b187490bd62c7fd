-- Addresses that several users share.
SELECT
    translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key,
    count(*) AS user_count, count(DISTINCT email) AS spellings,
    min(user_id_nk) AS first_user_id, max(user_id_nk) AS last_user_id
FROM dim_user
WHERE email_key <> ''
GROUP BY email_key
HAVING count(*) > 1
