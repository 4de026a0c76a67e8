-- Univariate F-score of each statistic against the points over the training rows,
-- F = r^2 (n - 2) / (1 - r^2) with r the Pearson correlation (null for a constant statistic);
-- the floor(42% of 15) = 6 highest are kept, ties by name.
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
), train AS (SELECT * FROM matrix WHERE split = 'train'), long_rows AS (
    UNPIVOT train ON completions, attempts, passing_yards, passing_tds, interceptions, sacks, carries, rushing_yards, rushing_tds, receptions, targets, receiving_yards, receiving_tds, fumbles_lost, target_share INTO NAME feature VALUE x
), r AS (
    SELECT feature, count(*) AS n,
           CASE WHEN var_pop(x) * var_pop(label) > 0
                THEN covar_pop(x, label) / sqrt(var_pop(x) * var_pop(label)) END AS r
    FROM long_rows GROUP BY feature
), f AS (
    SELECT feature,
           CASE WHEN r IS NULL THEN NULL WHEN 1 - r * r <= 0 THEN 'inf'::DOUBLE
                ELSE r * r * (n - 2) / (1 - r * r) END AS f_score
    FROM r
)
SELECT feature, f_score,
       f_score IS NOT NULL
       AND row_number() OVER (ORDER BY f_score IS NULL, f_score DESC, feature) <= 6 AS kept
FROM f
