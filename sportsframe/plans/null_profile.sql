-- Null count per column of the weekly feed (NaN counts as null) and rows with any null.
SELECT "column", nulls, nulls > 0 AS has_nulls FROM (
    SELECT 'player_id' AS "column", count(*) FILTER (WHERE player_id IS NULL) AS nulls FROM player_stats
    UNION ALL SELECT 'player_display_name' AS "column", count(*) FILTER (WHERE player_display_name IS NULL) AS nulls FROM player_stats
    UNION ALL SELECT 'position_group' AS "column", count(*) FILTER (WHERE position_group IS NULL) AS nulls FROM player_stats
    UNION ALL SELECT 'season' AS "column", count(*) FILTER (WHERE season IS NULL) AS nulls FROM player_stats
    UNION ALL SELECT 'week' AS "column", count(*) FILTER (WHERE week IS NULL) AS nulls FROM player_stats
    UNION ALL SELECT 'season_type' AS "column", count(*) FILTER (WHERE season_type IS NULL) AS nulls FROM player_stats
    UNION ALL SELECT 'recent_team' AS "column", count(*) FILTER (WHERE recent_team IS NULL) AS nulls FROM player_stats
    UNION ALL SELECT 'opponent_team' AS "column", count(*) FILTER (WHERE opponent_team IS NULL) AS nulls FROM player_stats
    UNION ALL SELECT 'completions' AS "column", count(*) FILTER (WHERE (completions IS NULL OR isnan(completions))) AS nulls FROM player_stats
    UNION ALL SELECT 'attempts' AS "column", count(*) FILTER (WHERE (attempts IS NULL OR isnan(attempts))) AS nulls FROM player_stats
    UNION ALL SELECT 'passing_yards' AS "column", count(*) FILTER (WHERE (passing_yards IS NULL OR isnan(passing_yards))) AS nulls FROM player_stats
    UNION ALL SELECT 'passing_tds' AS "column", count(*) FILTER (WHERE (passing_tds IS NULL OR isnan(passing_tds))) AS nulls FROM player_stats
    UNION ALL SELECT 'interceptions' AS "column", count(*) FILTER (WHERE (interceptions IS NULL OR isnan(interceptions))) AS nulls FROM player_stats
    UNION ALL SELECT 'sacks' AS "column", count(*) FILTER (WHERE (sacks IS NULL OR isnan(sacks))) AS nulls FROM player_stats
    UNION ALL SELECT 'carries' AS "column", count(*) FILTER (WHERE (carries IS NULL OR isnan(carries))) AS nulls FROM player_stats
    UNION ALL SELECT 'rushing_yards' AS "column", count(*) FILTER (WHERE (rushing_yards IS NULL OR isnan(rushing_yards))) AS nulls FROM player_stats
    UNION ALL SELECT 'rushing_tds' AS "column", count(*) FILTER (WHERE (rushing_tds IS NULL OR isnan(rushing_tds))) AS nulls FROM player_stats
    UNION ALL SELECT 'receptions' AS "column", count(*) FILTER (WHERE (receptions IS NULL OR isnan(receptions))) AS nulls FROM player_stats
    UNION ALL SELECT 'targets' AS "column", count(*) FILTER (WHERE (targets IS NULL OR isnan(targets))) AS nulls FROM player_stats
    UNION ALL SELECT 'receiving_yards' AS "column", count(*) FILTER (WHERE (receiving_yards IS NULL OR isnan(receiving_yards))) AS nulls FROM player_stats
    UNION ALL SELECT 'receiving_tds' AS "column", count(*) FILTER (WHERE (receiving_tds IS NULL OR isnan(receiving_tds))) AS nulls FROM player_stats
    UNION ALL SELECT 'fumbles_lost' AS "column", count(*) FILTER (WHERE (fumbles_lost IS NULL OR isnan(fumbles_lost))) AS nulls FROM player_stats
    UNION ALL SELECT 'target_share' AS "column", count(*) FILTER (WHERE (target_share IS NULL OR isnan(target_share))) AS nulls FROM player_stats
    UNION ALL SELECT 'fantasy_points_ppr' AS "column", count(*) FILTER (WHERE (fantasy_points_ppr IS NULL OR isnan(fantasy_points_ppr))) AS nulls FROM player_stats
    UNION ALL SELECT 'loaded_at' AS "column", count(*) FILTER (WHERE loaded_at IS NULL) AS nulls FROM player_stats
    UNION ALL SELECT '*', count(*) FILTER (WHERE player_id IS NULL OR player_display_name IS NULL OR position_group IS NULL OR season IS NULL OR week IS NULL OR season_type IS NULL OR recent_team IS NULL OR opponent_team IS NULL OR (completions IS NULL OR isnan(completions)) OR (attempts IS NULL OR isnan(attempts)) OR (passing_yards IS NULL OR isnan(passing_yards)) OR (passing_tds IS NULL OR isnan(passing_tds)) OR (interceptions IS NULL OR isnan(interceptions)) OR (sacks IS NULL OR isnan(sacks)) OR (carries IS NULL OR isnan(carries)) OR (rushing_yards IS NULL OR isnan(rushing_yards)) OR (rushing_tds IS NULL OR isnan(rushing_tds)) OR (receptions IS NULL OR isnan(receptions)) OR (targets IS NULL OR isnan(targets)) OR (receiving_yards IS NULL OR isnan(receiving_yards)) OR (receiving_tds IS NULL OR isnan(receiving_tds)) OR (fumbles_lost IS NULL OR isnan(fumbles_lost)) OR (target_share IS NULL OR isnan(target_share)) OR (fantasy_points_ppr IS NULL OR isnan(fantasy_points_ppr)) OR loaded_at IS NULL) FROM player_stats
)
