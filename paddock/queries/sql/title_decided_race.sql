-- The first race of each season after which one driver leads every other by more than is still open, by every driver's total after every race.
WITH latest AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS last_drop FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.last_drop
),
calendar AS (
    SELECT year, raceId, row_number() OVER (PARTITION BY year ORDER BY date, raceId) AS number, count(*) OVER (PARTITION BY year) AS races
    FROM races WHERE year IS NOT NULL
),
scored AS (
    SELECT calendar.year, calendar.number, driverId, CAST(max(coalesce(points, 0)) AS DOUBLE) AS points
    FROM latest JOIN calendar USING (raceId) WHERE driverId IS NOT NULL GROUP BY ALL
),
totals AS (
    SELECT c.year, c.number, d.driverId,
           (SELECT coalesce(sum(points), 0) FROM scored s WHERE s.year = c.year AND s.driverId = d.driverId AND s.number <= c.number) AS total
    FROM calendar c JOIN (SELECT DISTINCT year, driverId FROM scored) d ON c.year = d.year
),
ranked AS (
    SELECT *, row_number() OVER w AS place, total - coalesce(lead(total) OVER w, 0) AS lead
    FROM totals WINDOW w AS (PARTITION BY year, number ORDER BY total DESC)
),
most AS (SELECT year, number, max(points) AS most FROM scored GROUP BY ALL),
decided AS (
    SELECT * FROM ranked r WHERE place = 1
    AND lead > (SELECT coalesce(sum(most), 0) FROM most m WHERE m.year = r.year AND m.number > r.number)
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY number) = 1
)
SELECT c.year AS race_year, CAST(any_value(c.races) AS INT) AS races, any_value(d.driverId) AS driver_id,
       any_value(c.raceId) FILTER (c.number = d.number) AS race_id, CAST(any_value(d.number) AS INT) AS race_number, any_value(d.lead) AS lead
FROM calendar c LEFT JOIN decided d ON c.year = d.year GROUP BY c.year
