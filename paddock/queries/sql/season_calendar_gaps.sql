-- Days between a season's races, and races sharing a round number.
SELECT year AS race_year, raceId AS race_id, round, date AS race_date,
       CAST(date - lag(date) OVER (PARTITION BY year ORDER BY date NULLS FIRST, raceId NULLS FIRST) AS INT) AS days_since_previous,
       count(*) OVER (PARTITION BY year, round) AS races_in_round
FROM races
