-- Teammates per season: races together and who finished ahead.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
),
cars AS (
    SELECT raceId, constructorId, driverId, min(positionOrder) AS po FROM (SELECT DISTINCT * FROM latest)
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL AND positionOrder IS NOT NULL
    GROUP BY ALL
)
SELECT ra.year AS race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races, count(*) FILTER (WHERE a.po < b.po) AS a_ahead, count(*) FILTER (WHERE b.po < a.po) AS b_ahead
FROM cars a JOIN cars b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
LEFT JOIN races ra ON a.raceId = ra.raceId
GROUP BY ra.year, a.constructorId, a.driverId, b.driverId
