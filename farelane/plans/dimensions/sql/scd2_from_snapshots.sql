-- The route history in which any difference between listings, nulls included, starts a version.
WITH openings AS (
    SELECT
        *,
        CASE WHEN row_number() OVER listed = 1 THEN TIMESTAMP '1900-01-01' ELSE snapshot_ts END
            AS valid_from
    FROM stg_routes
    WINDOW listed AS (PARTITION BY route_id ORDER BY snapshot_ts)
    QUALIFY row_number() OVER listed = 1
        OR route_number IS DISTINCT FROM lag(route_number) OVER listed
        OR vehicle_type IS DISTINCT FROM lag(vehicle_type) OVER listed
        OR base_fare IS DISTINCT FROM lag(base_fare) OVER listed
)
SELECT
    route_id AS route_id_nk, valid_from,
    lead(valid_from, 1, TIMESTAMP '9999-12-31') OVER history AS valid_to,
    lead(valid_from) OVER history IS NULL AS is_current,
    route_number, vehicle_type, base_fare
FROM openings
WINDOW history AS (PARTITION BY route_id ORDER BY snapshot_ts)
