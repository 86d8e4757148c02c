-- Unclassified cars per season, team and cause.
WITH latest AS (
    SELECT DISTINCT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
),
rows AS (
    SELECT ra.year AS race_year, r.constructorId AS constructor_id, r.position, trim(s.status) AS cause
    FROM latest r JOIN races ra ON r.raceId = ra.raceId LEFT JOIN status s ON CAST(s.statusId AS VARCHAR) = r.statusId
)
SELECT o.race_year, o.constructor_id, o.cause, count(*) AS unclassified, any_value(t.entries) AS entries, count(*) / any_value(t.entries) AS share
FROM rows o
JOIN (SELECT race_year, constructor_id, count(*) AS entries FROM rows GROUP BY ALL) t
  ON o.race_year IS NOT DISTINCT FROM t.race_year AND o.constructor_id IS NOT DISTINCT FROM t.constructor_id
WHERE o.position IS NULL GROUP BY o.race_year, o.constructor_id, o.cause
