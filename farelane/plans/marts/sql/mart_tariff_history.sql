-- Each route's versions in order, with the change of fare.
WITH numbered AS (
    SELECT
        route_id_nk, (row_number() OVER history)::INTEGER AS version_no, route_number, base_fare,
        valid_from, valid_to, is_current, lag(base_fare) OVER history AS previous_fare
    FROM dim_route
    WINDOW history AS (PARTITION BY route_id_nk ORDER BY valid_from)
)
SELECT
    *, (base_fare - previous_fare)::DECIMAL(20, 2) AS fare_change,
    fare_change::DOUBLE / nullif(previous_fare, 0)::DOUBLE AS change_ratio
FROM numbered
