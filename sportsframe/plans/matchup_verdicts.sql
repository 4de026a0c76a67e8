-- Edge per measure (team 1 when its difference is above 0), winner and confidence of the
-- stored network's scores (null when a feature is null).
WITH g AS (SELECT DISTINCT ON (game_key) * FROM cbb_games ORDER BY game_key),
sides AS (
    SELECT season, w_team_id AS team_id, w_score - l_score AS dm, w_fgm - l_fgm AS dfgm,
           w_fgm3 - l_fgm3 AS dfgm3, w_to - l_to AS dto FROM g
    UNION ALL
    SELECT season, l_team_id, l_score - w_score, l_fgm - w_fgm, l_fgm3 - w_fgm3, l_to - w_to FROM g
), st AS (
    SELECT season, team_id, avg(dm) AS m1, avg(dfgm) AS m2, avg(dfgm3) AS m3, avg(dto) AS m4
    FROM sides GROUP BY season, team_id
), field AS (
    SELECT season, team_id,
           min(TRY_CAST(nullif(regexp_replace(seed, '[^0-9]', '', 'g'), '') AS INTEGER)) AS seed_no
    FROM cbb_seeds GROUP BY season, team_id
), f AS (SELECT field.*, m1, m2, m3, m4 FROM field LEFT JOIN st USING (season, team_id)), mf AS (
    SELECT a.season, a.team_id AS team_1, b.team_id AS team_2, b.seed_no - a.seed_no AS f1,
           a.m1 - b.m1 AS f2, a.m2 - b.m2 AS f3, a.m3 - b.m3 AS f4, a.m4 - b.m4 AS f5,
           b.m1 AS f6, b.m2 AS f7, b.m3 AS f8, b.m4 AS f9
    FROM f a JOIN f b ON a.season = b.season AND a.team_id <> b.team_id
), nw AS (
    SELECT DISTINCT layer, unit, input, weight FROM network_weights
), x0 AS (
    -- Unit 0 of each layer is the constant that carries the bias.
    SELECT season, team_1, team_2, unnest(range(10)) AS unit,
           unnest([1.0, f1, f2, f3, f4, f5, f6, f7, f8, f9]) AS v FROM mf
), x1 AS (
    SELECT x.season, x.team_1, x.team_2, w.unit, 1 / (1 + exp(-sum(w.weight * x.v))) AS v
    FROM x0 x JOIN nw w ON w.layer = 1 AND w.input = x.unit GROUP BY ALL
    UNION ALL SELECT season, team_1, team_2, 0, 1 FROM mf
), x2 AS (
    SELECT x.season, x.team_1, x.team_2, w.unit, 1 / (1 + exp(-sum(w.weight * x.v))) AS v
    FROM x1 x JOIN nw w ON w.layer = 2 AND w.input = x.unit GROUP BY ALL
    UNION ALL SELECT season, team_1, team_2, 0, 1 FROM mf
), x3 AS (
    SELECT x.season, x.team_1, x.team_2, w.unit, 1 / (1 + exp(-sum(w.weight * x.v))) AS v
    FROM x2 x JOIN nw w ON w.layer = 3 AND w.input = x.unit GROUP BY ALL
    UNION ALL SELECT season, team_1, team_2, 0, 1 FROM mf
), x4 AS (
    SELECT x.season, x.team_1, x.team_2, w.unit, 1 / (1 + exp(-sum(w.weight * x.v))) AS v
    FROM x3 x JOIN nw w ON w.layer = 4 AND w.input = x.unit GROUP BY ALL
    UNION ALL SELECT season, team_1, team_2, 0, 1 FROM mf
), x5 AS (
    SELECT x.season, x.team_1, x.team_2, w.unit, 1 / (1 + exp(-sum(w.weight * x.v))) AS v
    FROM x4 x JOIN nw w ON w.layer = 5 AND w.input = x.unit GROUP BY ALL
    UNION ALL SELECT season, team_1, team_2, 0, 1 FROM mf
), x6 AS (
    SELECT x.season, x.team_1, x.team_2, w.unit, 1 / (1 + exp(-sum(w.weight * x.v))) AS v
    FROM x5 x JOIN nw w ON w.layer = 6 AND w.input = x.unit GROUP BY ALL
    UNION ALL SELECT season, team_1, team_2, 0, 1 FROM mf
), sc AS (
    SELECT mf.*, CASE WHEN f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9 IS NOT NULL THEN x6.v END AS p
    FROM mf JOIN x6 USING (season, team_1, team_2) WHERE x6.unit = 1
)
SELECT season, team_1, team_2,
       CASE WHEN f1 > 0 THEN team_1 ELSE team_2 END AS edge_seed,
       CASE WHEN f2 > 0 THEN team_1 ELSE team_2 END AS edge_score,
       CASE WHEN p IS NULL THEN NULL WHEN p > 0.5 THEN team_1 ELSE team_2 END AS winner,
       CASE WHEN p IS NULL THEN NULL ELSE greatest(p, 1 - p) END AS confidence
FROM sc
