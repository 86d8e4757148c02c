-- Drivers with several names or nationalities in race results, and names of several drivers.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
),
versions AS (SELECT DISTINCT driverId, name, nationality, file_date FROM drivers),
people AS (
    SELECT r.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
           d.nationality AS driver_nationality, count(*) AS results, CAST(sum(r.points) AS DOUBLE) AS points
    FROM latest r
    JOIN races ra ON r.raceId = ra.raceId
    JOIN circuits c ON ra.circuitId = c.circuitId
    JOIN constructors co ON r.constructorId = co.constructorId
    JOIN versions d ON d.driverId = r.driverId
     AND d.file_date = (SELECT max(v.file_date) FROM versions v WHERE v.driverId = r.driverId AND v.file_date <= r.file_date)
    GROUP BY ALL
),
marked AS (
    SELECT driver_id, driver_name, driver_nationality,
           (SELECT count(*) FROM people o WHERE o.driver_id = p.driver_id) > 1 AS split,
           EXISTS (SELECT 1 FROM people o WHERE o.driver_id <> p.driver_id AND o.driver_name IS NOT DISTINCT FROM p.driver_name) AS shared,
           results, points
    FROM people p
)
SELECT * FROM marked WHERE split OR shared
