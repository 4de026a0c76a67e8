-- Nine features for every ordered pair of distinct seeded teams of a season.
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
), f AS (SELECT field.*, m1, m2, m3, m4 FROM field LEFT JOIN st USING (season, team_id))
SELECT a.season, a.team_id AS team_1, b.team_id AS team_2, b.seed_no - a.seed_no AS f1,
       a.m1 - b.m1 AS f2, a.m2 - b.m2 AS f3, a.m3 - b.m3 AS f4, a.m4 - b.m4 AS f5,
       b.m1 AS f6, b.m2 AS f7, b.m3 AS f8, b.m4 AS f9
FROM f a JOIN f b ON a.season = b.season AND a.team_id <> b.team_id
