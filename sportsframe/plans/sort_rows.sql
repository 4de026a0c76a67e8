-- Report order of the weekly rows: points descending (nulls last), then player, season, week, load time.
SELECT row_number() OVER (ORDER BY fantasy_points_ppr DESC NULLS LAST, player_id, season, week,
                          loaded_at) AS ord,
       player_id, season, week, fantasy_points_ppr
FROM player_stats
