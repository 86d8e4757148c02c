-- Places gained between grid and finish for classified cars that started on the grid.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, grid, position, grid - position AS positions_gained
FROM latest WHERE grid > 0 AND position IS NOT NULL
