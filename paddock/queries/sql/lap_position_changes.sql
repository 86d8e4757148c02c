-- Per race and driver: laps, laps gaining or losing a place on the previous lap, net change.
WITH laps AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times WHERE position IS NOT NULL),
per_lap AS (SELECT raceId, driverId, lap, min(position) AS position FROM laps GROUP BY ALL),
moves AS (
    SELECT a.*, p.position AS prev FROM per_lap a
    LEFT JOIN per_lap p ON p.raceId = a.raceId AND p.driverId = a.driverId AND p.lap = a.lap - 1
)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps,
       count(*) FILTER (WHERE position < prev) AS gains, count(*) FILTER (WHERE position > prev) AS losses,
       CAST(arg_min(position, lap) - arg_max(position, lap) AS INTEGER) AS net
FROM moves GROUP BY raceId, driverId
