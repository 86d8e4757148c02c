-- All-time record per driver id over the latest results, exact repeats once.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
),
rows AS (SELECT DISTINCT * EXCLUDE (file_date) , file_date FROM latest WHERE driverId IS NOT NULL AND raceId IS NOT NULL),
current_drivers AS (
    SELECT DISTINCT d.driverId, d.name FROM drivers d
    WHERE d.file_date = (SELECT max(v.file_date) FROM drivers v WHERE v.driverId = d.driverId)
),
per_race AS (
    SELECT r.driverId, r.raceId, min(position) AS best, sum(points) AS pts FROM rows r GROUP BY r.driverId, r.raceId
)
SELECT p.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
       count(*) AS starts, count(*) FILTER (WHERE best = 1) AS wins, count(*) FILTER (WHERE best <= 3) AS podiums,
       CAST(sum(pts) AS DOUBLE) AS points, min(best) AS best_finish,
       min(ra.year) AS first_season, max(ra.year) AS last_season
FROM per_race p
LEFT JOIN races ra ON p.raceId = ra.raceId
LEFT JOIN current_drivers d ON p.driverId = d.driverId
GROUP BY p.driverId, d.name
