-- The route versions valid at the cutoff.
SELECT *
FROM dim_route
WHERE valid_from <= TIMESTAMP '2024-12-30 12:00:00' AND TIMESTAMP '2024-12-30 12:00:00' < valid_to
