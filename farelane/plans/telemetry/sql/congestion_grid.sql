-- Speeds by map cell and hour of the day.
SELECT
    floor(latitude * 100)::INTEGER AS lat_cell, floor(longitude * 100)::INTEGER AS lon_cell,
    hour(event_time)::INTEGER AS hour, count(*) AS events_count, count(DISTINCT vehicle_id) AS vehicles,
    avg(speed_kmh)::DOUBLE AS avg_speed_kmh, count(*) FILTER (speed_kmh < 5) / count(*) AS slow_share
FROM located_events
WHERE speed_kmh BETWEEN 0 AND 150
GROUP BY ALL
