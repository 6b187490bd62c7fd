-- Rides between the map cells of their vehicle's last positions before their start and end.
WITH ends AS (
    SELECT ride_id_nk, vehicle_id_nk, ride_duration_sec, 'origin' AS side, start_ts AS moment
    FROM fact_ride
    WHERE end_ts >= start_ts
    UNION ALL
    SELECT ride_id_nk, vehicle_id_nk, ride_duration_sec, 'destination', end_ts FROM fact_ride
),
placed AS (
    SELECT
        ride_id_nk, ride_duration_sec, side,
        floor(latitude * 100)::INTEGER AS lat_cell, floor(longitude * 100)::INTEGER AS lon_cell
    FROM ends
    JOIN located_events
        ON vehicle_id = vehicle_id_nk AND event_time BETWEEN moment - INTERVAL 120 SECOND AND moment
    QUALIFY row_number() OVER (PARTITION BY ride_id_nk, side ORDER BY event_time DESC, event_id) = 1
)
SELECT
    o.lat_cell AS origin_lat_cell, o.lon_cell AS origin_lon_cell,
    d.lat_cell AS destination_lat_cell, d.lon_cell AS destination_lon_cell,
    count(*) AS rides, avg(o.ride_duration_sec) AS avg_duration_sec
FROM placed AS o
JOIN placed AS d ON d.ride_id_nk = o.ride_id_nk AND o.side = 'origin' AND d.side = 'destination'
GROUP BY ALL
