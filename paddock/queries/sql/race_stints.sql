-- Laps between pit stops; the lap of a stop ends its stint.
WITH laps AS (
    SELECT raceId, driverId, lap, min(milliseconds) AS ms FROM lap_times
    WHERE raceId IN (SELECT raceId FROM pit_stops) GROUP BY ALL
),
stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops WHERE driverId IS NOT NULL),
numbered AS (
    SELECT l.raceId, l.driverId, l.lap, l.ms, 1 + count(*) FILTER (WHERE s.lap < l.lap) AS stint,
           coalesce(bool_or(s.lap = l.lap), false) AS stopped
    FROM laps l LEFT JOIN stops s ON l.raceId = s.raceId AND l.driverId = s.driverId
    GROUP BY ALL
)
SELECT raceId AS race_id, driverId AS driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(ms) FILTER (WHERE NOT stopped) AS average_ms, min(ms) FILTER (WHERE NOT stopped) AS best_ms
FROM numbered GROUP BY raceId, driverId, stint
