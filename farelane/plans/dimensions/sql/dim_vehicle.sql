-- The vehicle dimension.
SELECT vehicle_id AS vehicle_id_nk, route_id AS route_id_nk, license_plate, capacity FROM stg_vehicles
