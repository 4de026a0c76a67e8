-- Every player-stat row whose (season, week, player_id) occurs more than once, with its count.
SELECT player_id, season, week, loaded_at, fantasy_points_ppr,
       count(*) OVER (PARTITION BY season, week, player_id) AS n
FROM player_stats
QUALIFY n > 1
