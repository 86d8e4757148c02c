-- Rows of every feed counted through its raw-layer table.
SELECT 'circuits' AS table_name, count(*) AS rows FROM circuits
UNION ALL
SELECT 'races' AS table_name, count(*) AS rows FROM races
UNION ALL
SELECT 'constructors' AS table_name, count(*) AS rows FROM constructors
UNION ALL
SELECT 'drivers' AS table_name, count(*) AS rows FROM drivers
UNION ALL
SELECT 'results' AS table_name, count(*) AS rows FROM results
UNION ALL
SELECT 'pit_stops' AS table_name, count(*) AS rows FROM pit_stops
UNION ALL
SELECT 'lap_times' AS table_name, count(*) AS rows FROM lap_times
UNION ALL
SELECT 'qualifying' AS table_name, count(*) AS rows FROM qualifying
