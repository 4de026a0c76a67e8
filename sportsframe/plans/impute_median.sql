-- Missing roster ages filled with the exact median age of the same position.
SELECT season, player_name, position,
       coalesce(age, median(age) OVER (PARTITION BY position)) AS age
FROM rosters
