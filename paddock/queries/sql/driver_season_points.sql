-- Points and distinct races per driver name in 2019 and 2020, ranked by points.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
),
versions AS (SELECT DISTINCT driverId, name, number, nationality, file_date FROM drivers),
race_results AS (
    SELECT ra.year AS race_year, ra.name AS race_name, ra.date AS race_day, r.raceId AS race_id,
           d.name.forename || ' ' || d.name.surname AS driver_name, d.nationality AS driver_nationality,
           co.name AS team, r.grid, r.points, r.position, r.file_date
    FROM latest r
    JOIN races ra ON r.raceId = ra.raceId
    JOIN circuits c ON ra.circuitId = c.circuitId
    JOIN constructors co ON r.constructorId = co.constructorId
    JOIN versions d ON d.driverId = r.driverId
     AND d.file_date = (SELECT max(v.file_date) FROM versions v WHERE v.driverId = r.driverId AND v.file_date <= r.file_date)
),
totals AS (
    SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points, count(DISTINCT race_name) AS races
    FROM race_results WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name
)
SELECT race_year, driver_name, total_points, races,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER) AS rank
FROM totals
