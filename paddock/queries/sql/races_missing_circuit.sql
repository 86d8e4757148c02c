-- Races whose circuit id is NULL or names no circuit.
SELECT raceId AS race_id, year AS race_year, name, circuitId AS circuit_id FROM races r
WHERE NOT EXISTS (SELECT 1 FROM circuits c WHERE c.circuitId = r.circuitId)
