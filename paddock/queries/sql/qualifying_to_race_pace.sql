-- Best valid qualifying time against best race lap per race and driver.
WITH q AS (SELECT DISTINCT * FROM qualifying),
t AS (
    SELECT raceId, driverId, unnest([q1, q2, q3]) AS s FROM q
),
valid AS (
    SELECT raceId, driverId,
           CAST(split_part(trim(s), ':', 1) AS INTEGER) * 60000
           + CAST(split_part(split_part(trim(s), ':', 2), '.', 1) AS INTEGER) * 1000
           + CAST(split_part(trim(s), '.', 2) AS INTEGER) AS ms
    FROM t WHERE regexp_full_match(trim(s), '\d{1,2}:\d{2}\.\d{3}')
),
quali AS (SELECT raceId, driverId, min(ms) AS qualifying_ms FROM valid GROUP BY ALL),
race AS (SELECT raceId, driverId, min(milliseconds) AS race_lap_ms FROM lap_times
         WHERE milliseconds IS NOT NULL GROUP BY ALL)
SELECT q.raceId AS race_id, q.driverId AS driver_id, qualifying_ms, race_lap_ms,
       round(race_lap_ms / qualifying_ms, 6) AS race_to_qualifying
FROM quali q JOIN race r ON q.raceId = r.raceId AND q.driverId = r.driverId
