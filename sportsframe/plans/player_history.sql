-- Earlier-season totals and season-to-date sums per player-week (points, passing yards).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY player_id, season, week
        ORDER BY loaded_at DESC, fantasy_points_ppr DESC NULLS LAST,
        player_display_name DESC NULLS LAST, position_group DESC NULLS LAST, season_type DESC NULLS LAST, recent_team DESC NULLS LAST, opponent_team DESC NULLS LAST, completions DESC NULLS LAST, attempts DESC NULLS LAST, passing_yards DESC NULLS LAST, passing_tds DESC NULLS LAST, interceptions DESC NULLS LAST, sacks DESC NULLS LAST, carries DESC NULLS LAST, rushing_yards DESC NULLS LAST, rushing_tds DESC NULLS LAST, receptions DESC NULLS LAST, targets DESC NULLS LAST, receiving_yards DESC NULLS LAST, receiving_tds DESC NULLS LAST, fumbles_lost DESC NULLS LAST, target_share DESC NULLS LAST) AS rn
    FROM player_stats
), cur AS (
    SELECT player_id, season, week,
           coalesce(fantasy_points_ppr, 0) AS points,
           coalesce(passing_yards, 0) AS passing_yards
    FROM ranked WHERE rn = 1
)
SELECT player_id, season, week, points,
       coalesce(sum(points) OVER (PARTITION BY player_id ORDER BY season
                RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS prev_points,
       coalesce(sum(points) OVER (PARTITION BY player_id, season ORDER BY week
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cum_points,
       coalesce(sum(passing_yards) OVER (PARTITION BY player_id ORDER BY season
                RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS prev_passing_yards,
       coalesce(sum(passing_yards) OVER (PARTITION BY player_id, season ORDER BY week
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cum_passing_yards
FROM cur
