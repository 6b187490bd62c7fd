-- Rides with impossible times.
WITH flagged AS (
    SELECT
        ride_id, user_id,
        coalesce(end_time < start_time, false) AS ends_before_start,
        coalesce(start_time < created_at, false) AS starts_before_signup,
        EXISTS (
            SELECT 1
            FROM stg_rides AS other
            WHERE other.user_id = r.user_id AND r.start_time < other.end_time
                AND (other.start_time, other.ride_id) < (r.start_time, r.ride_id)
        ) AS overlaps_earlier
    FROM stg_rides AS r
    LEFT JOIN stg_users USING (user_id)
)
SELECT * FROM flagged WHERE ends_before_start OR starts_before_signup OR overlaps_earlier
