-- The size and control total of each published mart.
WITH totals (mart_name, row_count, total) AS (
    SELECT 'mart_revenue_route_day', count(*), sum(rides) FROM mart_revenue_route_day
    UNION ALL SELECT 'mart_route_popularity', count(*), sum(rides) FROM mart_route_popularity
    UNION ALL SELECT 'mart_ride_duration', count(*), sum(completed_rides) FROM mart_ride_duration
    UNION ALL
    SELECT 'mart_payments_status_method', count(*), sum(payments) FROM mart_payments_status_method
    UNION ALL SELECT 'mart_speed_route_hour', count(*), sum(events_count) FROM mart_speed_route_hour
    UNION ALL SELECT 'mart_vehicle_load', count(*), sum(events_count) FROM mart_vehicle_load
)
SELECT mart_name, row_count, coalesce(total, 0)::BIGINT AS control_total FROM totals
