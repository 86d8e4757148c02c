-- Count, mean, sample standard deviation, minimum and maximum of the numeric circuit columns.
SELECT 'count' AS summary, CAST(count(circuitId) AS DOUBLE) AS circuit_id, CAST(count(lat) AS DOUBLE) AS lat, CAST(count(lng) AS DOUBLE) AS lng, CAST(count(alt) AS DOUBLE) AS alt FROM circuits
UNION ALL
SELECT 'mean' AS summary, CAST(avg(circuitId) AS DOUBLE) AS circuit_id, CAST(avg(lat) AS DOUBLE) AS lat, CAST(avg(lng) AS DOUBLE) AS lng, CAST(avg(alt) AS DOUBLE) AS alt FROM circuits
UNION ALL
SELECT 'stddev' AS summary, CAST(stddev_samp(circuitId) AS DOUBLE) AS circuit_id, CAST(stddev_samp(lat) AS DOUBLE) AS lat, CAST(stddev_samp(lng) AS DOUBLE) AS lng, CAST(stddev_samp(alt) AS DOUBLE) AS alt FROM circuits
UNION ALL
SELECT 'min' AS summary, CAST(min(circuitId) AS DOUBLE) AS circuit_id, CAST(min(lat) AS DOUBLE) AS lat, CAST(min(lng) AS DOUBLE) AS lng, CAST(min(alt) AS DOUBLE) AS alt FROM circuits
UNION ALL
SELECT 'max' AS summary, CAST(max(circuitId) AS DOUBLE) AS circuit_id, CAST(max(lat) AS DOUBLE) AS lat, CAST(max(lng) AS DOUBLE) AS lng, CAST(max(alt) AS DOUBLE) AS alt FROM circuits
