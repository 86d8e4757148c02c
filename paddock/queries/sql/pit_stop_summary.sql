-- Per race and driver: stops, total and longest stationary time, last lap with a stop.
WITH stops AS (SELECT DISTINCT * FROM pit_stops)
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT stop) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       max(milliseconds) AS longest_ms, max(lap) AS last_lap
FROM stops GROUP BY raceId, driverId
