-- Active users of each weekly cohort in each week since.
WITH members AS (
    SELECT
        user_id_nk, date_trunc('week', created_at)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM dim_user
    WHERE created_at IS NOT NULL
)
SELECT
    cohort_week, ((date_trunc('week', start_ts)::DATE - cohort_week) // 7)::INTEGER AS weeks_since_signup,
    cohort_users, count(DISTINCT user_id_nk) AS active_users, active_users / cohort_users AS retention
FROM members
JOIN fact_ride USING (user_id_nk)
WHERE start_ts >= cohort_week
GROUP BY 1, 2, 3
