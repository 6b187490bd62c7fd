-- The rides whose fact row differs between the cutoff and now.
WITH old AS (SELECT * EXCLUDE (ride_duration_sec, is_completed) FROM fact_ride__until_cutoff),
new AS (SELECT * EXCLUDE (ride_duration_sec, is_completed) FROM fact_ride),
changes AS (
    SELECT
        *, CASE WHEN ride_id_nk IN (SELECT ride_id_nk FROM old) THEN 'updated' ELSE 'inserted' END
            AS merge_action
    FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
    UNION ALL
    SELECT *, 'deleted' FROM old WHERE ride_id_nk NOT IN (SELECT ride_id_nk FROM new)
)
SELECT
    ride_id_nk, merge_action,
    ride_id_nk IN (SELECT natural_key FROM fact_quarantine__until_cutoff WHERE fact_name = 'fact_ride')
        AS was_quarantined,
    * EXCLUDE (ride_id_nk, merge_action)
FROM changes
