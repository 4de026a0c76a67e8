-- Missing roster ages filled with the mean age of the same season and position.
SELECT season, player_name, position,
       coalesce(age, avg(age) OVER (PARTITION BY season, position)) AS age
FROM rosters
