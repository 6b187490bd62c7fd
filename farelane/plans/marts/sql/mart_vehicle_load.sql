-- How full each vehicle ran each day.
SELECT
    vehicle_id_nk, window_start::DATE AS service_date, capacity,
    sum(m.events_count)::BIGINT AS events_count,
    sum(avg_passengers_estimated * m.events_count)::DOUBLE
        / sum(m.events_count) FILTER (avg_passengers_estimated IS NOT NULL) AS avg_passengers,
    CASE WHEN capacity > 0 THEN avg_passengers / capacity END AS load_factor,
    CASE WHEN capacity > 0 THEN max(avg_passengers_estimated)::DOUBLE / capacity END AS peak_load_factor,
    CASE WHEN capacity > 0 THEN count(*) FILTER (avg_passengers_estimated > capacity) END
        AS overloaded_windows
FROM fact_vehicle_movement AS m
JOIN dim_vehicle USING (vehicle_id_nk)
GROUP BY 1, 2, 3
