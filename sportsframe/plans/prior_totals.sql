-- Points and rushing yards of each player over the three earlier seasons (current rows).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, week
        ORDER BY loaded_at DESC, fantasy_points_ppr DESC NULLS LAST,
        player_display_name DESC NULLS LAST, position_group DESC NULLS LAST, season_type DESC NULLS LAST, recent_team DESC NULLS LAST, opponent_team DESC NULLS LAST, completions DESC NULLS LAST, attempts DESC NULLS LAST, passing_yards DESC NULLS LAST, passing_tds DESC NULLS LAST, interceptions DESC NULLS LAST, sacks DESC NULLS LAST, carries DESC NULLS LAST, rushing_yards DESC NULLS LAST, rushing_tds DESC NULLS LAST, receptions DESC NULLS LAST, targets DESC NULLS LAST, receiving_yards DESC NULLS LAST, receiving_tds DESC NULLS LAST, fumbles_lost DESC NULLS LAST, target_share DESC NULLS LAST) AS rn
    FROM player_stats
), seasons AS (
    SELECT player_id, season, sum(coalesce(fantasy_points_ppr, 0)) AS points,
           sum(coalesce(rushing_yards, 0)) AS rushing_yards
    FROM ranked WHERE rn = 1 GROUP BY player_id, season
)
SELECT a.player_id, a.season,
       coalesce((SELECT sum(b.points) FROM seasons b WHERE b.player_id = a.player_id
                 AND b.season BETWEEN a.season - 3 AND a.season - 1), 0) AS prev_points,
       coalesce((SELECT sum(b.rushing_yards) FROM seasons b WHERE b.player_id = a.player_id
                 AND b.season BETWEEN a.season - 3 AND a.season - 1), 0) AS prev_rushing_yards
FROM seasons a
