-- Distinct pit stops with durations parsed from seconds or minutes text; minutes mean a red-flag stop.
WITH stops AS (SELECT DISTINCT * FROM pit_stops),
parsed AS (
    SELECT *, trim(duration) AS t,
           regexp_full_match(trim(duration), '\d+\.\d{1,3}') AS in_seconds,
           regexp_full_match(trim(duration), '\d+:\d{2}\.\d{1,3}') AS in_minutes
    FROM stops
),
ms AS (
    SELECT *,
           CASE WHEN in_seconds THEN CAST(split_part(t, '.', 1) AS INTEGER) * 1000
                                     + CAST(rpad(split_part(t, '.', 2), 3, '0') AS INTEGER)
                WHEN in_minutes THEN CAST(split_part(t, ':', 1) AS INTEGER) * 60000
                                     + CAST(split_part(split_part(t, ':', 2), '.', 1) AS INTEGER) * 1000
                                     + CAST(rpad(split_part(t, '.', 2), 3, '0') AS INTEGER) END AS duration_ms
    FROM parsed
)
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, duration, duration_ms,
       coalesce(in_minutes, false) AS red_flag, milliseconds, duration_ms IS NOT DISTINCT FROM milliseconds AS agrees
FROM ms
