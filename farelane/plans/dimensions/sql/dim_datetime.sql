-- The time dimension by the second.
SELECT
    epoch(ts)::BIGINT AS time_sk,
    ts, ts::DATE AS date, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month,
    day(ts)::INTEGER AS day, hour(ts)::INTEGER AS hour, minute(ts)::INTEGER AS minute,
    dayofweek(ts)::INTEGER + 1 AS day_of_week, isodow(ts) >= 6 AS is_weekend
FROM (SELECT DISTINCT date_trunc('second', moment) AS ts FROM business_instants)
WHERE ts IS NOT NULL
