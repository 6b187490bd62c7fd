-- The payments whose fact row differs between the cutoff and now.
WITH old AS (SELECT * FROM fact_payment__until_cutoff),
new AS (SELECT * FROM fact_payment),
changes AS (
    SELECT
        *, CASE WHEN payment_id_nk IN (SELECT payment_id_nk FROM old) THEN 'updated' ELSE 'inserted' END
            AS merge_action
    FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
    UNION ALL
    SELECT *, 'deleted' FROM old WHERE payment_id_nk NOT IN (SELECT payment_id_nk FROM new)
)
SELECT
    payment_id_nk, merge_action,
    payment_id_nk IN (SELECT natural_key FROM fact_quarantine__until_cutoff WHERE fact_name = 'fact_payment')
        AS was_quarantined,
    * EXCLUDE (payment_id_nk, merge_action)
FROM changes
