-- The time dimension by the minute, with position events and the starts of their windows.
WITH moments AS (
    SELECT moment FROM business_instants
    UNION ALL SELECT event_time FROM stg_vehicle_positions
    UNION ALL SELECT window_start FROM movement_5min
)
SELECT
    epoch(ts)::BIGINT AS time_sk,
    ts, ts::DATE AS date, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month,
    day(ts)::INTEGER AS day, hour(ts)::INTEGER AS hour, minute(ts)::INTEGER AS minute,
    dayofweek(ts)::INTEGER + 1 AS day_of_week, isodow(ts) >= 6 AS is_weekend
FROM (SELECT DISTINCT date_trunc('minute', moment) AS ts FROM moments)
WHERE ts IS NOT NULL
