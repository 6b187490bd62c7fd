-- Both facts by day after an undisturbed second run.
SELECT
    'fact_ride' AS fact_name, start_ts::DATE AS fact_date, count(*) AS row_count,
    count(DISTINCT user_id_nk) AS user_count, sum(fare_amount)::DECIMAL(20, 2) AS amount_total,
    count(*) FILTER (NOT is_current) AS closed_version_rows
FROM fact_ride__second_run AS f
JOIN dim_route__second_run AS d ON d.route_id_nk = f.route_id_nk AND d.valid_from = f.route_valid_from
GROUP BY fact_date
UNION ALL
SELECT
    'fact_payment', created_ts::DATE AS fact_date, count(*), count(DISTINCT user_id_nk),
    sum(amount)::DECIMAL(20, 2), 0
FROM fact_payment
GROUP BY fact_date
