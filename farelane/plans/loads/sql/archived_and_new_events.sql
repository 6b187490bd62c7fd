-- The archived events, and those of the messages that the archive lacks.
SELECT * FROM stg_vehicle_positions
UNION ALL
SELECT * FROM stg_position_messages WHERE event_id NOT IN (SELECT event_id FROM stg_vehicle_positions)
