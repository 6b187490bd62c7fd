-- The windows that the watermark has passed. Watermarks start in 1970.
SELECT *
FROM movement_5min__of_timely_events
WHERE window_start >= TIMESTAMP '1970-01-01'
    AND window_start + INTERVAL 15 MINUTE <= (
        SELECT max(event_time) FROM event_copies WHERE event_time <= received_at
    )
