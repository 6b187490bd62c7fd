-- Each ride id against its payments.
WITH paired AS (
    SELECT
        ride_id_nk, fare_amount, r.ride_id_nk IS NOT NULL AS is_ride, count(payment_id_nk) AS payments,
        count(*) FILTER (status = 'success') AS successful_payments,
        (sum(amount) FILTER (status = 'success'))::DECIMAL(20, 2) AS paid_amount
    FROM fact_ride AS r
    FULL JOIN fact_payment AS p USING (ride_id_nk)
    WHERE ride_id_nk IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (is_ride),
    CASE
        WHEN NOT is_ride THEN 'no_ride'
        WHEN payments = 0 THEN 'no_payment'
        WHEN successful_payments = 0 THEN 'unpaid'
        WHEN successful_payments > 1 THEN 'paid_repeatedly'
        WHEN fare_amount IS NULL OR paid_amount IS NULL THEN 'amount_unknown'
        WHEN abs(fare_amount - paid_amount) >= 0.01 THEN 'amount_differs'
        ELSE 'matched'
    END AS outcome
FROM paired
