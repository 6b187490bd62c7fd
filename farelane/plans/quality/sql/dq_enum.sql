-- Values outside those allowed.
WITH bad (table_name, column_name, bad_value) AS (
    SELECT 'route_snapshots', 'vehicle_type', vehicle_type
    FROM route_snapshots WHERE vehicle_type NOT IN ('bus', 'tram', 'metro')
    UNION ALL
    SELECT 'raw_payments', 'payment_method', payment_method
    FROM raw_payments WHERE payment_method NOT IN ('card', 'sbp', 'wallet')
    UNION ALL
    SELECT 'raw_payments', 'status', status
    FROM raw_payments WHERE status NOT IN ('success', 'failed', 'pending')
)
SELECT *, count(*) AS row_count FROM bad GROUP BY ALL
