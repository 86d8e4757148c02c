-- Race and driver pairs whose recorded laps differ from the laps their result states, or lack either.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
),
recorded AS (SELECT raceId, driverId, count(DISTINCT lap) AS lap_rows FROM lap_times
             WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY ALL),
stated AS (SELECT raceId, driverId, max(laps) AS result_laps FROM latest
           WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY ALL)
SELECT coalesce(a.raceId, b.raceId) AS race_id, coalesce(a.driverId, b.driverId) AS driver_id, lap_rows, result_laps
FROM recorded a FULL JOIN stated b ON a.raceId = b.raceId AND a.driverId = b.driverId
WHERE (lap_rows = result_laps) IS NOT TRUE
