-- Overlapping versions of different routes with the same number.
SELECT
    a.route_id_nk AS route_id_a, b.route_id_nk AS route_id_b,
    greatest(a.valid_from, b.valid_from) AS clash_from, least(a.valid_to, b.valid_to) AS clash_to,
    a.route_number
FROM dim_route AS a
JOIN dim_route AS b ON a.route_number = b.route_number AND a.route_id_nk < b.route_id_nk
WHERE clash_from < clash_to
