-- Per team and season: games, score total and means of measures and margins.
WITH g AS (SELECT DISTINCT ON (game_key) * FROM cbb_games ORDER BY game_key),
sides AS (
    SELECT season, w_team_id AS team_id, w_score AS score, w_fgm AS fgm, w_fgm3 AS fgm3, w_to AS "to",
           w_score - l_score AS dm, w_fgm - l_fgm AS dfgm, w_fgm3 - l_fgm3 AS dfgm3, w_to - l_to AS dto
    FROM g
    UNION ALL
    SELECT season, l_team_id, l_score, l_fgm, l_fgm3, l_to,
           l_score - w_score, l_fgm - w_fgm, l_fgm3 - w_fgm3, l_to - w_to
    FROM g
)
SELECT season, team_id, count(*) AS games, sum(score)::BIGINT AS score_sum, avg(score) AS score_mean,
       avg(fgm) AS fgm_mean, avg(fgm3) AS fgm3_mean, avg("to") AS to_mean,
       avg(dm) AS score_margin_mean, avg(dfgm) AS fgm_margin_mean, avg(dfgm3) AS fgm3_margin_mean,
       avg(dto) AS to_margin_mean
FROM sides GROUP BY season, team_id
