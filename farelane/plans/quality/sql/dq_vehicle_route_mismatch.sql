-- Vehicles seen on another route than their assigned one.
WITH reported AS (
    SELECT
        vehicle_id_nk, m.route_id_nk AS reported_route_id, v.route_id_nk AS assigned_route_id,
        count(*) AS window_count, sum(events_count)::BIGINT AS events_count,
        min(window_start) AS first_window, max(window_start) AS last_window,
        count(*) / sum(count(*)) OVER (PARTITION BY vehicle_id_nk) AS window_share
    FROM fact_vehicle_movement AS m
    JOIN dim_vehicle AS v USING (vehicle_id_nk)
    GROUP BY 1, 2, 3
)
SELECT * FROM reported WHERE reported_route_id <> assigned_route_id
