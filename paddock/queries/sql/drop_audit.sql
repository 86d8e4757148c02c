-- Rows per race in the first results drop.
SELECT raceId AS race_id, count(*) AS rows FROM results WHERE file_date = '2021-03-21' GROUP BY raceId ORDER BY race_id DESC
