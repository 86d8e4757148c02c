-- Per season, the top-ten scores of the drivers ranked 10 or better.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
),
current_drivers AS (
    SELECT DISTINCT d.driverId, d.name FROM drivers d
    WHERE d.file_date = (SELECT max(v.file_date) FROM drivers v WHERE v.driverId = d.driverId)
),
calculated AS (
    SELECT ra.year AS race_year, co.name AS team_name, d.name.forename || ' ' || d.name.surname AS driver_name,
           CAST(11 - r.position AS INTEGER) AS calculated_points
    FROM latest r
    JOIN current_drivers d ON r.driverId = d.driverId
    JOIN constructors co ON r.constructorId = co.constructorId
    JOIN races ra ON r.raceId = ra.raceId
    WHERE r.position <= 10
),
kept AS (
    SELECT driver_name, avg(calculated_points) AS avg_points
    FROM calculated GROUP BY driver_name HAVING count(*) >= 50
),
ranked AS (SELECT driver_name, rank() OVER (ORDER BY avg_points DESC) AS driver_rank FROM kept)
SELECT race_year, driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calculated
WHERE EXISTS (SELECT 1 FROM ranked k WHERE k.driver_rank <= 10 AND k.driver_name IS NOT DISTINCT FROM calculated.driver_name)
GROUP BY race_year, driver_name
ORDER BY race_year ASC, avg_points DESC
