-- The player-week stage as stored and read back: the same rows and values.
WITH weeks AS (
    -- Current player-week rows with canonical teams, nulls as 0, points and depth rank.
    WITH codes(raw_code, team) AS (VALUES
            ('AMB', 'AMB'),
            ('BRP', 'BRP'),
            ('CHB', 'CHB'),
            ('DUN', 'DUN'),
            ('EWK', 'EWK'),
            ('FAL', 'FAL'),
            ('GLR', 'GLR'),
            ('HBY', 'HBY'),
            ('IRV', 'IRV'),
            ('JUF', 'JUF'),
            ('KPT', 'KPT'),
            ('LOW', 'LOW'),
            ('MIL', 'MIL'),
            ('NTH', 'NTH'),
            ('OAK', 'OAK'),
            ('PNC', 'PNC'),
            ('QHL', 'QHL'),
            ('RDW', 'RDW'),
            ('STB', 'STB'),
            ('THB', 'THB'),
            ('UPV', 'UPV'),
            ('WMR', 'WMR'),
            ('YAR', 'YAR'),
            ('ZPC', 'ZPC'),
            ('ASH', 'ASH'),
            ('BLK', 'BLK'),
            ('CRH', 'CRH'),
            ('DRF', 'DRF'),
            ('EMB', 'EMB'),
            ('FOX', 'FOX'),
            ('GRY', 'GRY'),
            ('HGM', 'HGM'),
            ('KPO', 'KPT'),
            ('DRW', 'DRF'),
            ('JF', 'JUF'),
            ('HB', 'HBY')
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY player_id, season, week
            ORDER BY loaded_at DESC, fantasy_points_ppr DESC NULLS LAST, player_display_name DESC NULLS LAST, position_group DESC NULLS LAST, season_type DESC NULLS LAST, recent_team DESC NULLS LAST, opponent_team DESC NULLS LAST, completions DESC NULLS LAST, attempts DESC NULLS LAST, passing_yards DESC NULLS LAST, passing_tds DESC NULLS LAST, interceptions DESC NULLS LAST, sacks DESC NULLS LAST, carries DESC NULLS LAST, rushing_yards DESC NULLS LAST, rushing_tds DESC NULLS LAST, receptions DESC NULLS LAST, targets DESC NULLS LAST, receiving_yards DESC NULLS LAST, receiving_tds DESC NULLS LAST, fumbles_lost DESC NULLS LAST, target_share DESC NULLS LAST) AS rn
        FROM player_stats
    ), cur AS (
        SELECT r.player_id, r.player_display_name, r.position_group, r.season, r.week,
               t.team, o.team AS opponent, coalesce(r.fantasy_points_ppr, 0) AS points
        FROM ranked r LEFT JOIN codes t ON upper(trim(r.recent_team)) = t.raw_code
        LEFT JOIN codes o ON upper(trim(r.opponent_team)) = o.raw_code
        WHERE rn = 1
    ), chart AS (
        SELECT season, week, c.team, full_name, position, min(TRY_CAST(depth_team AS INTEGER)) AS depth
        FROM depth_charts d JOIN codes c ON upper(trim(d.club_code)) = c.raw_code
        GROUP BY ALL
    ), j AS (
        SELECT cur.*, chart.depth FROM cur LEFT JOIN chart
          ON cur.season = chart.season AND cur.week = chart.week AND cur.team = chart.team
         AND cur.player_display_name = chart.full_name AND cur.position_group = chart.position
    )
    SELECT player_id, player_display_name, position_group, season, week, team, opponent, points,
           coalesce(depth, max(depth) OVER (PARTITION BY season, week, team, position_group) + 1, 1) AS depth
    FROM j
)
SELECT player_id, season, week, points FROM weeks
