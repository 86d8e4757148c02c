-- The fastest lap of each race; ties give one row per race, driver and lap.
WITH laps AS (SELECT DISTINCT * FROM lap_times WHERE milliseconds IS NOT NULL AND raceId IS NOT NULL),
best AS (SELECT raceId, min(milliseconds) AS ms FROM laps GROUP BY raceId)
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, min(l.milliseconds) AS milliseconds, min(l.time) AS time
FROM laps l JOIN best b ON l.raceId = b.raceId AND l.milliseconds = b.ms
GROUP BY l.raceId, l.driverId, l.lap
