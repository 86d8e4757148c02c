-- One row per version of each driver across deliveries.
WITH d AS (SELECT DISTINCT * FROM drivers),
marked AS (
    SELECT *, lag(file_date) OVER w AS prev_date,
           lag((driverRef, number, code, name, dob, nationality, url)) OVER w AS prev
    FROM d WINDOW w AS (PARTITION BY driverId ORDER BY file_date)
),
starts AS (
    SELECT * FROM marked
    WHERE prev_date IS NULL OR (driverRef, number, code, name, dob, nationality, url) IS DISTINCT FROM prev
)
SELECT driverId AS driver_id, name.forename AS forename, name.surname AS surname, number, nationality, dob,
       file_date AS valid_from, lead(file_date) OVER (PARTITION BY driverId ORDER BY file_date) AS valid_to,
       lead(file_date) OVER (PARTITION BY driverId ORDER BY file_date) IS NULL AS is_current
FROM starts
