-- Delivered results rows failing validation, with the first rule they break.
SELECT resultId AS result_id, raceId AS race_id, file_date,
       CASE WHEN raceId IS NULL THEN 'missing_race'
            WHEN driverId IS NULL THEN 'missing_driver'
            WHEN constructorId IS NULL THEN 'missing_constructor'
            WHEN position IS NOT NULL AND position IS DISTINCT FROM positionOrder THEN 'position_mismatch'
            WHEN points IS NULL OR points < 0 THEN 'bad_points'
            WHEN laps IS NULL OR laps < 0 THEN 'bad_laps' END AS reason
FROM results
WHERE reason IS NOT NULL
