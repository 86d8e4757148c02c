-- Driver and constructor standings carry the same points and wins in every season.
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
driver_totals AS (
    SELECT race_year, driver_name, driver_nationality, team, CAST(sum(points) AS DOUBLE) AS total_points,
           count(*) FILTER (WHERE position = 1) AS wins
    FROM race_results GROUP BY race_year, driver_name, driver_nationality, team
),
driver_standings AS (
    SELECT *, rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS rank FROM driver_totals
),
team_totals AS (
    SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points, count(*) FILTER (WHERE position = 1) AS wins
    FROM race_results GROUP BY race_year, team
),
constructor_standings AS (
    SELECT *, rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS rank FROM team_totals
),
d AS (SELECT race_year, sum(total_points) AS driver_points, sum(wins) AS driver_wins FROM driver_standings GROUP BY race_year),
t AS (SELECT race_year, sum(total_points) AS team_points, sum(wins) AS team_wins FROM constructor_standings GROUP BY race_year)
SELECT coalesce(d.race_year, t.race_year) AS race_year, driver_points, team_points,
       CAST(driver_wins AS BIGINT) AS driver_wins, CAST(team_wins AS BIGINT) AS team_wins,
       coalesce(abs(driver_points - team_points) <= 1e-6, driver_points IS NULL AND team_points IS NULL)
         AND driver_wins IS NOT DISTINCT FROM team_wins AS consistent
FROM d FULL JOIN t ON d.race_year IS NOT DISTINCT FROM t.race_year
