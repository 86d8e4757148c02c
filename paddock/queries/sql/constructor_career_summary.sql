-- All-time record per constructor id over the latest results, exact repeats once.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
),
rows AS (SELECT DISTINCT * FROM latest WHERE constructorId IS NOT NULL AND raceId IS NOT NULL)
SELECT r.constructorId AS constructor_id, co.name, count(*) AS entries, count(DISTINCT r.raceId) AS races,
       count(DISTINCT r.raceId) FILTER (WHERE r.position = 1) AS wins,
       CAST(sum(r.points) AS DOUBLE) AS points, count(DISTINCT ra.year) AS seasons
FROM rows r
LEFT JOIN races ra ON r.raceId = ra.raceId
LEFT JOIN constructors co ON r.constructorId = co.constructorId
GROUP BY r.constructorId, co.name
