-- Stops made 1 to 5 laps before a rival who was ahead by 3 seconds at most, from all pairs of drivers.
WITH timed AS (
    SELECT raceId, driverId, lap, min(milliseconds) AS lap_ms FROM lap_times WHERE lap >= 1 GROUP BY ALL
),
elapsed AS (
    SELECT raceId, driverId, lap, CASE WHEN count(lap_ms) OVER w = lap THEN CAST(sum(lap_ms) OVER w AS BIGINT) END AS ms
    FROM timed WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)
),
stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops WHERE driverId IS NOT NULL),
rivals AS (
    SELECT s.raceId, s.driverId, s.lap, r.driverId AS rival, m.ms - r.ms AS gap,
           (SELECT min(n.lap) FROM stops n WHERE n.raceId = s.raceId AND n.driverId = r.driverId AND n.lap >= s.lap) AS rival_lap
    FROM stops s
    JOIN elapsed m ON m.raceId = s.raceId AND m.driverId = s.driverId AND m.lap = s.lap - 1
    JOIN elapsed r ON r.raceId = s.raceId AND r.driverId <> s.driverId AND r.lap = s.lap - 1 AND m.ms - r.ms BETWEEN 1 AND 3000
),
closest AS (
    SELECT * FROM rivals WHERE rival_lap - lap BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY gap, rival) = 1
)
SELECT c.raceId AS race_id, c.driverId AS driver_id, c.lap, c.rival AS rival_id, c.rival_lap, c.gap AS gap_before_ms,
       m.ms - r.ms AS gap_after_ms, m.ms - r.ms < 0 AS gained
FROM closest c
LEFT JOIN elapsed m ON m.raceId = c.raceId AND m.driverId = c.driverId AND m.lap = c.rival_lap + 1
LEFT JOIN elapsed r ON r.raceId = c.raceId AND r.driverId = c.rival AND r.lap = c.rival_lap + 1
