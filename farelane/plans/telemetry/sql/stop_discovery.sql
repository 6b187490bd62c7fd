-- Patches of touching cells with at least three reports of standing still each.
WITH RECURSIVE standing AS MATERIALIZED (
    SELECT *, {y: floor(latitude * 2000)::INTEGER, x: floor(longitude * 2000)::INTEGER} AS cell
    FROM located_events
    WHERE speed_kmh = 0
),
dense AS MATERIALIZED (SELECT cell FROM standing GROUP BY cell HAVING count(*) >= 3),
touching AS MATERIALIZED (
    SELECT a.cell AS here, b.cell AS there
    FROM dense AS a
    JOIN dense AS b ON b.cell.y BETWEEN a.cell.y - 1 AND a.cell.y + 1 AND abs(a.cell.x - b.cell.x) <= 1
),
reach AS (
    SELECT cell, cell AS reached FROM dense
    UNION
    SELECT cell, there FROM reach JOIN touching ON here = reached
)
SELECT
    stop.y AS lat_cell, stop.x AS lon_cell, count(DISTINCT cell) AS cells, count(*) AS events_count,
    count(DISTINCT vehicle_id) AS vehicles,
    avg(latitude)::DOUBLE AS latitude, avg(longitude)::DOUBLE AS longitude
FROM standing
JOIN (SELECT cell, min(reached) AS stop FROM reach GROUP BY cell) USING (cell)
GROUP BY 1, 2
