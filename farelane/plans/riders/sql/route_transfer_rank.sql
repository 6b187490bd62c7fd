-- Twenty literal steps of PageRank over the transfers.
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT
        route_id_nk, sum(arriving)::BIGINT AS transfers_in, sum(leaving)::BIGINT AS transfers_out,
        count(*) OVER () AS node_count
    FROM (
        SELECT to_route_id AS route_id_nk, transfers AS arriving, 0 AS leaving FROM route_transfer_matrix
        UNION ALL SELECT from_route_id, 0, transfers FROM route_transfer_matrix
    )
    GROUP BY route_id_nk
),
shares AS MATERIALIZED (
    SELECT from_route_id AS giver, to_route_id AS taker, transfers / transfers_out AS share, node_count
    FROM route_transfer_matrix
    JOIN nodes ON route_id_nk = from_route_id
    UNION ALL
    SELECT a.route_id_nk, b.route_id_nk, (a.transfers_out = 0)::INTEGER / a.node_count, a.node_count
    FROM nodes AS a
    JOIN nodes AS b ON a.transfers_out = 0 OR a.route_id_nk = b.route_id_nk
),
scores AS (
    SELECT 0 AS step, route_id_nk, 1 / node_count AS score FROM nodes
    UNION ALL
    SELECT step + 1, taker, 0.15::DOUBLE / node_count + 0.85 * sum(score * share)
    FROM scores
    JOIN shares ON giver = route_id_nk
    WHERE step < 20
    GROUP BY step, taker, node_count
)
SELECT route_id_nk, score, transfers_in, transfers_out
FROM scores
JOIN nodes USING (route_id_nk)
WHERE step = 20
