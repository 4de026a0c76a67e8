-- Seasons with this season's raw team inside the player's unbroken run of roster seasons.
WITH one AS (
    SELECT season, player_name, position, arg_min(team, (week, team)) AS team
    FROM rosters GROUP BY season, player_name, position
), isl AS (
    SELECT *, season - row_number() OVER (PARTITION BY player_name, position ORDER BY season) AS island
    FROM one
)
SELECT season, player_name, position, team,
       count(*) OVER (PARTITION BY player_name, position, island, team ORDER BY season
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tenure
FROM isl
