-- What each snapshot did to each route that was known by then.
WITH compared AS (
    SELECT
        runs.snapshot_ts, known.route_id AS route_id_nk,
        runs.snapshot_ts = known.first_listed AS is_new,
        listed.route_id IS NULL AS is_absent,
        coalesce(listed.route_number <> stored.route_number, false) AS number_changed,
        coalesce(listed.vehicle_type <> stored.vehicle_type, false) AS type_changed,
        coalesce(listed.base_fare <> stored.base_fare, false) AS fare_changed
    FROM (SELECT route_id, min(snapshot_ts) AS first_listed FROM stg_routes GROUP BY ALL) AS known
    JOIN (SELECT DISTINCT snapshot_ts FROM stg_routes) AS runs ON runs.snapshot_ts >= known.first_listed
    LEFT JOIN stg_routes AS listed
        ON listed.route_id = known.route_id AND listed.snapshot_ts = runs.snapshot_ts
    LEFT JOIN dim_route AS stored
        ON stored.route_id_nk = known.route_id
        AND stored.valid_from < runs.snapshot_ts AND runs.snapshot_ts <= stored.valid_to
)
SELECT
    snapshot_ts, route_id_nk,
    CASE
        WHEN is_new THEN 'new'
        WHEN is_absent THEN 'absent'
        WHEN number_changed OR type_changed OR fare_changed THEN 'changed'
        ELSE 'unchanged'
    END AS change_kind,
    number_changed, type_changed, fare_changed
FROM compared
