-- Distinct players with a row holding a null (or NaN) in any column, and how many such rows.
SELECT player_id, position_group, count(*) AS rows FROM player_stats
WHERE player_id IS NULL OR player_display_name IS NULL OR position_group IS NULL OR season IS NULL OR week IS NULL OR season_type IS NULL OR recent_team IS NULL OR opponent_team IS NULL OR (completions IS NULL OR isnan(completions)) OR (attempts IS NULL OR isnan(attempts)) OR (passing_yards IS NULL OR isnan(passing_yards)) OR (passing_tds IS NULL OR isnan(passing_tds)) OR (interceptions IS NULL OR isnan(interceptions)) OR (sacks IS NULL OR isnan(sacks)) OR (carries IS NULL OR isnan(carries)) OR (rushing_yards IS NULL OR isnan(rushing_yards)) OR (rushing_tds IS NULL OR isnan(rushing_tds)) OR (receptions IS NULL OR isnan(receptions)) OR (targets IS NULL OR isnan(targets)) OR (receiving_yards IS NULL OR isnan(receiving_yards)) OR (receiving_tds IS NULL OR isnan(receiving_tds)) OR (fumbles_lost IS NULL OR isnan(fumbles_lost)) OR (target_share IS NULL OR isnan(target_share)) OR (fantasy_points_ppr IS NULL OR isnan(fantasy_points_ppr)) OR loaded_at IS NULL
GROUP BY player_id, position_group
