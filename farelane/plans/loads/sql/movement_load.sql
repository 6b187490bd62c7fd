-- The movement fact of the decoded messages.
SELECT * FROM fact_vehicle_movement__of_messages
