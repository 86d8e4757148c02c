-- Latest result rows that race results would lose, with the reasons.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
),
versions AS (SELECT DISTINCT driverId, file_date FROM drivers),
flags AS (
    SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, r.constructorId AS constructor_id,
           ra.raceId IS NULL AS missing_race,
           NOT EXISTS (SELECT 1 FROM versions v WHERE v.driverId = r.driverId AND v.file_date <= r.file_date) AS missing_driver,
           NOT EXISTS (SELECT 1 FROM constructors co WHERE co.constructorId = r.constructorId) AS missing_constructor,
           ra.raceId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM circuits c WHERE c.circuitId = ra.circuitId) AS missing_circuit
    FROM latest r LEFT JOIN races ra ON r.raceId = ra.raceId
)
SELECT * FROM flags WHERE missing_race OR missing_driver OR missing_constructor OR missing_circuit
