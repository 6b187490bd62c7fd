-- Each exported end of a ride with its first successful payment within the hour.
SELECT r.ride_id, r.end_time, min(p.created_at) AS paid_at, paid_at IS NULL AS is_overdue
FROM (SELECT DISTINCT ride_id, end_time FROM raw_rides) AS r
LEFT JOIN raw_payments AS p
    ON p.ride_id = r.ride_id AND p.status = 'success'
    AND p.created_at BETWEEN r.end_time AND r.end_time + INTERVAL 1 HOUR
WHERE r.ride_id IS NOT NULL AND r.end_time IS NOT NULL
GROUP BY 1, 2
