-- Each event once. This is the copy that is kept if all of them arrive in the same batch.
SELECT * EXCLUDE (received_at) FROM stg_vehicle_positions
