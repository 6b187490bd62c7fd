-- Vehicle-minutes with another vehicle of the same number within 300 metres.
WITH minutes AS (
    SELECT vehicle_id, date_trunc('minute', event_time) AS minute, route_number, phi, lam
    FROM located_events
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, minute ORDER BY event_time DESC, event_id) = 1
),
checked AS (
    SELECT
        route_number, minute, a.vehicle_id,
        bool_or(a.vehicle_id <> b.vehicle_id AND 2 * 6371 * asin(least(1, sqrt(
            pow(sin((a.phi - b.phi) / 2), 2) + cos(a.phi) * cos(b.phi) * pow(sin((a.lam - b.lam) / 2), 2)
        ))) <= 0.3) AS is_bunched
    FROM minutes AS a
    JOIN minutes AS b USING (route_number, minute)
    GROUP BY ALL
)
SELECT
    route_number, minute::DATE AS service_date, count(*) AS vehicle_minutes,
    count(*) FILTER (is_bunched) AS bunched_minutes
FROM checked
GROUP BY ALL
