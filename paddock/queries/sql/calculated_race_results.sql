-- Top-ten finishes of every race scored 11 minus position, with current driver names.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
),
current_drivers AS (
    SELECT DISTINCT d.driverId, d.name FROM drivers d
    WHERE d.file_date = (SELECT max(v.file_date) FROM drivers v WHERE v.driverId = d.driverId)
)
SELECT ra.year AS race_year, co.name AS team_name, d.name.forename || ' ' || d.name.surname AS driver_name,
       r.position, r.points, CAST(11 - r.position AS INTEGER) AS calculated_points
FROM latest r
JOIN current_drivers d ON r.driverId = d.driverId
JOIN constructors co ON r.constructorId = co.constructorId
JOIN races ra ON r.raceId = ra.raceId
WHERE r.position <= 10
