-- Result rows changed, added or removed between consecutive deliveries of a race.
WITH rows AS (SELECT DISTINCT * FROM results WHERE raceId IS NOT NULL),
deliveries AS (SELECT DISTINCT raceId, file_date FROM rows),
pairs AS (
    SELECT raceId, file_date AS earlier_drop, lead(file_date) OVER (PARTITION BY raceId ORDER BY file_date) AS later_drop
    FROM deliveries
),
p AS (SELECT * FROM pairs WHERE later_drop IS NOT NULL),
old AS (SELECT p.raceId, p.earlier_drop, p.later_drop, r.* EXCLUDE (raceId, file_date) FROM p JOIN rows r ON r.raceId = p.raceId AND r.file_date = p.earlier_drop),
new AS (SELECT p.raceId, p.earlier_drop, p.later_drop, r.* EXCLUDE (raceId, file_date) FROM p JOIN rows r ON r.raceId = p.raceId AND r.file_date = p.later_drop)
SELECT coalesce(o.raceId, n.raceId) AS race_id, coalesce(o.resultId, n.resultId) AS result_id,
       coalesce(o.earlier_drop, n.earlier_drop) AS earlier_drop, coalesce(o.later_drop, n.later_drop) AS later_drop,
       CASE WHEN o.resultId IS NULL THEN 'added' WHEN n.resultId IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM old o FULL JOIN new n
  ON o.raceId = n.raceId AND o.earlier_drop = n.earlier_drop AND o.resultId = n.resultId
WHERE o.resultId IS NULL OR n.resultId IS NULL
   OR (o.driverId, o.constructorId, o.number, o.grid, o.position, o.positionText, o.positionOrder, o.points, o.laps,
       o.time, o.milliseconds, o.fastestLap, o.rank, o.fastestLapTime, o.fastestLapSpeed, o.statusId)
      IS DISTINCT FROM
      (n.driverId, n.constructorId, n.number, n.grid, n.position, n.positionText, n.positionOrder, n.points, n.laps,
       n.time, n.milliseconds, n.fastestLap, n.rank, n.fastestLapTime, n.fastestLapSpeed, n.statusId)
