-- Circuits and the 2019 races held there (full join on circuit id).
SELECT c.circuitId AS circuit_id, c.name AS circuit_name, c.location, c.country, r.raceId AS race_id,
       r.name AS race_name, r.round
FROM circuits c FULL JOIN (SELECT * FROM races WHERE year = 2019) r ON c.circuitId = r.circuitId
