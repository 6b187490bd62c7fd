-- The movement fact of archive and messages together, and what the messages did to each window.
SELECT
    merged.*,
    CASE
        WHEN archived.events_count IS NULL THEN 'inserted'
        WHEN archived.events_count = merged.events_count THEN 'kept'
        ELSE 'updated'
    END AS merge_action
FROM fact_vehicle_movement__of_archive_and_messages AS merged
LEFT JOIN fact_vehicle_movement AS archived USING (vehicle_id_nk, route_id_nk, window_start)
