-- Teammates met and beaten per driver and season, by listing every pair.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId = m.raceId AND r.file_date = m.last_drop
),
entries AS (
    SELECT true AS raced, raceId, constructorId, driverId, positionOrder AS place FROM latest
    UNION ALL SELECT false, raceId, constructorId, driverId, position FROM qualifying
),
cars AS (
    SELECT raced, raceId, constructorId, driverId, min(place) AS place FROM entries
    WHERE raceId IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL AND place IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT a.raced, a.raceId, a.driverId, b.place > a.place AS beaten
    FROM cars a JOIN cars b ON a.raced = b.raced AND a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId <> b.driverId
)
SELECT r.year AS race_year, driverId AS driver_id,
       count(DISTINCT raceId) FILTER (WHERE raced) AS races,
       count(*) FILTER (WHERE raced) AS race_rivals,
       count(*) FILTER (WHERE raced AND beaten) AS race_beaten,
       count(DISTINCT raceId) FILTER (WHERE NOT raced) AS qualifyings,
       count(*) FILTER (WHERE NOT raced) AS qualifying_rivals,
       count(*) FILTER (WHERE NOT raced AND beaten) AS qualifying_beaten
FROM pairs JOIN (SELECT DISTINCT raceId, year FROM races) r USING (raceId)
GROUP BY r.year, driverId
