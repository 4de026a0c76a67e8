-- Error of the train-mean predictor per position over every row of the current player-week
-- matrix: n, mean absolute error and R-squared (null when the points are constant).
WITH distinct_rows AS (SELECT DISTINCT * FROM player_stats),
current_rows AS (
    SELECT * FROM distinct_rows
    QUALIFY row_number() OVER (PARTITION BY player_id, season, week
                               ORDER BY loaded_at DESC NULLS LAST,
                                       fantasy_points_ppr IS NOT NULL DESC,
                                       fantasy_points_ppr DESC NULLS LAST,
                                       player_display_name DESC NULLS LAST,
                                       position_group DESC NULLS LAST,
                                       season_type DESC NULLS LAST,
                                       recent_team DESC NULLS LAST,
                                       opponent_team DESC NULLS LAST,
                                       completions DESC NULLS LAST,
                                       attempts DESC NULLS LAST,
                                       passing_yards DESC NULLS LAST,
                                       passing_tds DESC NULLS LAST,
                                       interceptions DESC NULLS LAST,
                                       sacks DESC NULLS LAST,
                                       carries DESC NULLS LAST,
                                       rushing_yards DESC NULLS LAST,
                                       rushing_tds DESC NULLS LAST,
                                       receptions DESC NULLS LAST,
                                       targets DESC NULLS LAST,
                                       receiving_yards DESC NULLS LAST,
                                       receiving_tds DESC NULLS LAST,
                                       fumbles_lost DESC NULLS LAST,
                                       target_share DESC NULLS LAST) = 1
), matrix AS (
    SELECT player_id, season, week, position_group,
           coalesce(completions, 0) AS completions,
           coalesce(attempts, 0) AS attempts,
           coalesce(passing_yards, 0) AS passing_yards,
           coalesce(passing_tds, 0) AS passing_tds,
           coalesce(interceptions, 0) AS interceptions,
           coalesce(sacks, 0) AS sacks,
           coalesce(carries, 0) AS carries,
           coalesce(rushing_yards, 0) AS rushing_yards,
           coalesce(rushing_tds, 0) AS rushing_tds,
           coalesce(receptions, 0) AS receptions,
           coalesce(targets, 0) AS targets,
           coalesce(receiving_yards, 0) AS receiving_yards,
           coalesce(receiving_tds, 0) AS receiving_tds,
           coalesce(fumbles_lost, 0) AS fumbles_lost,
           coalesce(target_share, 0) AS target_share,
           coalesce(fantasy_points_ppr, 0) AS label,
           CASE WHEN season = (SELECT max(season) FROM current_rows) THEN 'test' ELSE 'train' END
               AS split
    FROM current_rows
), train AS (SELECT * FROM matrix WHERE split = 'train'), means AS (
    SELECT position_group, avg(label) AS predicted FROM train GROUP BY position_group
), scored AS (
    SELECT m.position_group, m.label, p.predicted
    FROM matrix m LEFT JOIN means p ON p.position_group = m.position_group
)
SELECT position_group, count(*) AS n, avg(abs(predicted - label)) AS mae,
       CASE WHEN var_pop(label) * count(*) > 0
            THEN 1 - sum((predicted - label) * (predicted - label)) / (var_pop(label) * count(*))
       END AS r2
FROM scored GROUP BY position_group
