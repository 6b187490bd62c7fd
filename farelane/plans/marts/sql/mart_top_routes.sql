-- The ten busiest routes of each week.
WITH weekly AS (
    SELECT
        date_trunc('week', start_ts)::DATE AS week_start, route_id_nk, count(*) AS rides,
        sum(fare_amount)::DECIMAL(20, 2) AS revenue
    FROM fact_ride
    GROUP BY ALL
)
SELECT
    week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY rides DESC, route_id_nk))::INTEGER AS place,
    route_id_nk, rides, revenue
FROM weekly
QUALIFY place <= 10
