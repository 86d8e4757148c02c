-- Season constructor standings over race results after every drop.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
),
versions AS (SELECT DISTINCT driverId, name, number, nationality, file_date FROM drivers),
race_results AS (
    SELECT ra.year AS race_year, co.name AS team, r.points, r.position
    FROM latest r
    JOIN races ra ON r.raceId = ra.raceId
    JOIN circuits c ON ra.circuitId = c.circuitId
    JOIN constructors co ON r.constructorId = co.constructorId
    JOIN versions d ON d.driverId = r.driverId
     AND d.file_date = (SELECT max(v.file_date) FROM versions v WHERE v.driverId = r.driverId AND v.file_date <= r.file_date)
),
totals AS (
    SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
           count(*) FILTER (WHERE position = 1) AS wins
    FROM race_results GROUP BY race_year, team
)
SELECT team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank,
       race_year
FROM totals
