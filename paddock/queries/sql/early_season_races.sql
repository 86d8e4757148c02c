-- Races of 2019 up to round 5 with their start timestamps.
SELECT raceId AS race_id, round, circuitId AS circuit_id, name,
       try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp, year AS race_year
FROM races WHERE year = 2019 AND round <= 5
