-- The rides whose route version has another start or fare once the cutoff's snapshot is known.
WITH old AS (
    SELECT ride_id_nk, valid_from AS old_valid_from, base_fare AS old_base_fare
    FROM fact_ride__without_cutoff_snapshot AS f
    JOIN dim_route__without_cutoff_snapshot AS d
        ON d.route_id_nk = f.route_id_nk AND d.valid_from = f.route_valid_from
)
SELECT
    ride_id_nk, f.route_id_nk, start_ts, old_valid_from, old_base_fare,
    valid_from AS new_valid_from, base_fare AS new_base_fare
FROM fact_ride AS f
JOIN dim_route AS d ON d.route_id_nk = f.route_id_nk AND d.valid_from = f.route_valid_from
LEFT JOIN old USING (ride_id_nk)
WHERE old_valid_from IS NULL OR old_valid_from <> valid_from OR old_base_fare <> base_fare
