-- Rows delivered more than once, per feed.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS extra_copies FROM (
SELECT 'results' AS table_name, (SELECT count(*) FROM results) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM results)) AS distinct_rows
UNION ALL
SELECT 'drivers' AS table_name, (SELECT count(*) FROM drivers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers)) AS distinct_rows
UNION ALL
SELECT 'pit_stops' AS table_name, (SELECT count(*) FROM pit_stops) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops)) AS distinct_rows
UNION ALL
SELECT 'lap_times' AS table_name, (SELECT count(*) FROM lap_times) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)) AS distinct_rows
UNION ALL
SELECT 'qualifying' AS table_name, (SELECT count(*) FROM qualifying) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM qualifying)) AS distinct_rows
)
