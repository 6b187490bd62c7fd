-- The raw rides of each date.
SELECT
    start_time::DATE AS ride_date, count(*) AS row_count, count(DISTINCT ride_id) AS ride_ids,
    min(start_time) AS first_start, max(start_time) AS last_start,
    count(*) FILTER (landed_at > TIMESTAMP '2024-12-30 12:00:00') AS second_delivery_rows
FROM raw_rides
GROUP BY ALL
