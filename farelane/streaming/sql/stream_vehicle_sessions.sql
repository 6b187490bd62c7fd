-- Runs of a vehicle's reports that are at most ten minutes apart.
WITH reports AS (
    SELECT
        *, event_time > lag(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time)
            + INTERVAL 10 MINUTE AS after_gap
    FROM (SELECT DISTINCT vehicle_id, event_time FROM event_copies)
)
SELECT vehicle_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS reports
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS session
    FROM reports
)
GROUP BY vehicle_id, session
