-- The stream ends with the fact that the batch job loads.
SELECT * FROM movement_load
