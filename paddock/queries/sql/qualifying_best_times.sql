-- Best valid session time of each qualifying entry, in milliseconds.
WITH q AS (SELECT DISTINCT * FROM qualifying),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(q1), '\d{1,2}:\d{2}\.\d{3}') THEN CAST(split_part(trim(q1), ':', 1) AS INTEGER) * 60000 + CAST(split_part(split_part(trim(q1), ':', 2), '.', 1) AS INTEGER) * 1000 + CAST(split_part(trim(q1), '.', 2) AS INTEGER) END AS t1, CASE WHEN regexp_full_match(trim(q2), '\d{1,2}:\d{2}\.\d{3}') THEN CAST(split_part(trim(q2), ':', 1) AS INTEGER) * 60000 + CAST(split_part(split_part(trim(q2), ':', 2), '.', 1) AS INTEGER) * 1000 + CAST(split_part(trim(q2), '.', 2) AS INTEGER) END AS t2, CASE WHEN regexp_full_match(trim(q3), '\d{1,2}:\d{2}\.\d{3}') THEN CAST(split_part(trim(q3), ':', 1) AS INTEGER) * 60000 + CAST(split_part(split_part(trim(q3), ':', 2), '.', 1) AS INTEGER) * 1000 + CAST(split_part(trim(q3), '.', 2) AS INTEGER) END AS t3 FROM q)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, position,
       CASE WHEN coalesce(t1, t2, t3) IS NULL THEN NULL ELSE least(coalesce(t1, 2147483647), coalesce(t2, 2147483647), coalesce(t3, 2147483647)) END AS best_ms,
       CAST((t1 IS NOT NULL)::INT + (t2 IS NOT NULL)::INT + (t3 IS NOT NULL)::INT AS INTEGER) AS sessions
FROM t
