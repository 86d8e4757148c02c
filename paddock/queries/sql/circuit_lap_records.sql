-- The fastest lap ever driven at each circuit.
WITH laps AS (
    SELECT DISTINCT l.raceId, l.driverId, l.lap, l.milliseconds, ra.circuitId, ra.year
    FROM lap_times l JOIN races ra ON l.raceId = ra.raceId WHERE l.milliseconds IS NOT NULL
),
best AS (SELECT circuitId, min(milliseconds) AS ms FROM laps GROUP BY circuitId)
SELECT DISTINCT l.circuitId AS circuit_id, l.raceId AS race_id, l.year AS race_year, l.driverId AS driver_id, l.lap,
       l.milliseconds
FROM laps l JOIN best b ON l.circuitId IS NOT DISTINCT FROM b.circuitId AND l.milliseconds = b.ms
