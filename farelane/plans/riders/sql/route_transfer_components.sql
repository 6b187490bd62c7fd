-- Each route's network, from all the routes that it reaches.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT from_route_id AS here, to_route_id AS there FROM route_transfer_matrix
    UNION SELECT to_route_id, from_route_id FROM route_transfer_matrix
),
reach AS (
    SELECT route_id_nk, route_id_nk AS reached FROM dim_route WHERE is_current
    UNION
    SELECT route_id_nk, there FROM reach JOIN links ON here = reached
)
SELECT route_id_nk, min(reached) AS network_id, count(*) AS network_routes FROM reach GROUP BY ALL
