-- The daily revenue figures that differ between the cutoff and now.
SELECT
    route_id_nk, ride_date, coalesce(old.rides, 0) AS old_rides, old.revenue AS old_revenue,
    coalesce(new.rides, 0) AS new_rides, new.revenue AS new_revenue
FROM mart_revenue_route_day__until_cutoff AS old
FULL JOIN mart_revenue_route_day AS new USING (route_id_nk, ride_date)
WHERE old.rides IS DISTINCT FROM new.rides OR old.revenue IS DISTINCT FROM new.revenue
