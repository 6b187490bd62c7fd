-- Rides whose first settled payment failed, with their first successful payment if there is one.
WITH first_settled AS (
    SELECT * FROM fact_payment
    WHERE ride_id_nk IS NOT NULL AND status IN ('success', 'failed')
    QUALIFY row_number() OVER (PARTITION BY ride_id_nk ORDER BY created_ts, payment_id_nk) = 1
),
first_paid AS (
    SELECT * FROM fact_payment
    WHERE status = 'success'
    QUALIFY row_number() OVER (PARTITION BY ride_id_nk ORDER BY created_ts, payment_id_nk) = 1
)
SELECT
    f.payment_method, count(*) AS declined_rides, count(p.ride_id_nk) AS recovered_rides,
    count(p.ride_id_nk) FILTER (p.payment_method IS DISTINCT FROM f.payment_method) AS switched_method_rides,
    avg(date_diff('second', f.created_ts, p.created_ts)) AS avg_recovery_sec,
    (sum(f.amount) FILTER (p.ride_id_nk IS NULL))::DECIMAL(20, 2) AS lost_amount
FROM first_settled AS f
LEFT JOIN first_paid AS p ON p.ride_id_nk = f.ride_id_nk
WHERE f.status = 'failed'
GROUP BY f.payment_method
