-- Rows stored per race after loading every results drop, largest first.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
)
SELECT raceId AS race_id, count(*) AS rows, max(file_date) AS file_date FROM latest GROUP BY raceId ORDER BY rows DESC
