-- Speed by route and hour of the day, each window weighing as many events as it has.
SELECT
    route_id_nk, hour(window_start)::INTEGER AS hour, count(*) AS window_count,
    sum(m.events_count)::BIGINT AS events_count,
    (sum(m.avg_speed_kmh * m.events_count) * 100)::DOUBLE
        / (100 * sum(m.events_count) FILTER (m.avg_speed_kmh IS NOT NULL)) AS avg_speed_kmh,
    max(m.max_speed_kmh) AS max_speed_kmh
FROM fact_vehicle_movement AS m
GROUP BY ALL
