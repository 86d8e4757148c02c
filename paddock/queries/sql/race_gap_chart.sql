-- Elapsed time, place and gaps of every driver after every lap.
WITH timed AS (
    SELECT raceId, driverId, lap, min(milliseconds) AS lap_ms FROM lap_times WHERE lap >= 1 GROUP BY ALL
),
summed AS (
    SELECT *, CASE WHEN count(lap_ms) OVER w = lap THEN CAST(sum(lap_ms) OVER w AS BIGINT) END AS elapsed_ms
    FROM timed WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)
),
totals AS (SELECT DISTINCT raceId, lap, elapsed_ms FROM summed WHERE elapsed_ms IS NOT NULL),
ahead AS (SELECT *, lag(elapsed_ms) OVER (PARTITION BY raceId, lap ORDER BY elapsed_ms) AS next_ms FROM totals),
ranked AS (
    SELECT raceId, driverId, lap, rank() OVER w AS place, elapsed_ms - min(elapsed_ms) OVER w AS behind_leader
    FROM summed WHERE elapsed_ms IS NOT NULL WINDOW w AS (PARTITION BY raceId, lap ORDER BY elapsed_ms)
)
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.lap, s.lap_ms, s.elapsed_ms, r.place,
       r.behind_leader AS gap_to_leader_ms, s.elapsed_ms - a.next_ms AS gap_ahead_ms
FROM summed s
LEFT JOIN ranked r ON s.raceId IS NOT DISTINCT FROM r.raceId AND s.driverId IS NOT DISTINCT FROM r.driverId AND s.lap = r.lap
LEFT JOIN ahead a ON s.raceId IS NOT DISTINCT FROM a.raceId AND s.lap = a.lap AND s.elapsed_ms = a.elapsed_ms
