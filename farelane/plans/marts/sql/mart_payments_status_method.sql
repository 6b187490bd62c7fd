-- Payments by method and status.
WITH shared AS (
    SELECT
        *,
        avg(CASE WHEN status = 'success' THEN 1 ELSE 0 END) OVER (PARTITION BY payment_method)
            AS method_success_share
    FROM fact_payment
)
SELECT
    payment_method, status, count(*) AS payments, sum(amount)::DECIMAL(20, 2) AS amount_total,
    method_success_share
FROM shared
GROUP BY ALL
