-- The rows of each warehouse table, and the money in the facts.
SELECT 'dim_user' AS table_name, count(*) AS row_count, NULL::DECIMAL(20, 2) AS amount_total FROM dim_user
UNION ALL SELECT 'dim_vehicle', count(*), NULL FROM dim_vehicle
UNION ALL SELECT 'dim_route', count(*), NULL FROM dim_route
UNION ALL SELECT 'dim_datetime', count(*), NULL FROM dim_datetime
UNION ALL SELECT 'fact_ride', count(*), sum(fare_amount)::DECIMAL(20, 2) FROM fact_ride
UNION ALL SELECT 'fact_payment', count(*), sum(amount)::DECIMAL(20, 2) FROM fact_payment
UNION ALL SELECT 'fact_quarantine', count(*), NULL FROM fact_quarantine
