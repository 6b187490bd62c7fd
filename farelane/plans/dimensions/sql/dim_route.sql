-- The route dimension: walk each route's listings in order, carrying its current version along.
WITH RECURSIVE listings AS (
    SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY snapshot_ts) AS step FROM stg_routes
),
walk AS (
    SELECT
        route_id, step,
        {
            valid_from: TIMESTAMP '1900-01-01', route_number: route_number,
            vehicle_type: vehicle_type, base_fare: coalesce(base_fare, 0.00)
        } AS version
    FROM listings
    WHERE step = 1
    UNION ALL
    SELECT
        l.route_id, l.step,
        CASE
            WHEN l.route_number <> w.version.route_number
                OR l.vehicle_type <> w.version.vehicle_type
                OR l.base_fare <> w.version.base_fare
            THEN {
                valid_from: l.snapshot_ts, route_number: l.route_number,
                vehicle_type: l.vehicle_type, base_fare: coalesce(l.base_fare, 0.00)
            }
            ELSE w.version
        END
    FROM walk AS w
    JOIN listings AS l ON l.route_id = w.route_id AND l.step = w.step + 1
)
SELECT
    route_id AS route_id_nk, valid_from,
    lead(valid_from, 1, TIMESTAMP '9999-12-31') OVER history AS valid_to,
    lead(valid_from) OVER history IS NULL AS is_current,
    route_number, vehicle_type, base_fare
FROM (SELECT DISTINCT route_id, version.* FROM walk)
WINDOW history AS (PARTITION BY route_id ORDER BY valid_from)
