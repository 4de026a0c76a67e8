-- Valid rows of the weekly feed, repeats kept, with canonical team and opponent codes: key present,
-- week 1 to 22, season type REG for weeks 1-18 and POST for 19-22, and a team that resolves.
WITH codes(raw, code) AS (VALUES ('AMB', 'AMB'), ('BRP', 'BRP'), ('CHB', 'CHB'), ('DUN', 'DUN'),
    ('EWK', 'EWK'), ('FAL', 'FAL'), ('GLR', 'GLR'), ('HBY', 'HBY'), ('IRV', 'IRV'),
    ('JUF', 'JUF'), ('KPT', 'KPT'), ('LOW', 'LOW'), ('MIL', 'MIL'), ('NTH', 'NTH'),
    ('OAK', 'OAK'), ('PNC', 'PNC'), ('QHL', 'QHL'), ('RDW', 'RDW'), ('STB', 'STB'),
    ('THB', 'THB'), ('UPV', 'UPV'), ('WMR', 'WMR'), ('YAR', 'YAR'), ('ZPC', 'ZPC'),
    ('ASH', 'ASH'), ('BLK', 'BLK'), ('CRH', 'CRH'), ('DRF', 'DRF'), ('EMB', 'EMB'),
    ('FOX', 'FOX'), ('GRY', 'GRY'), ('HGM', 'HGM'), ('DRW', 'DRF'), ('HB', 'HBY'),
    ('JF', 'JUF'), ('KPO', 'KPT'))
SELECT player_id, season, week, season_type,
       (SELECT code FROM codes WHERE raw = upper(trim(recent_team))) AS team,
       (SELECT code FROM codes WHERE raw = upper(trim(opponent_team))) AS opponent,
       position_group, fantasy_points_ppr, loaded_at
FROM player_stats
WHERE player_id IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL
  AND week BETWEEN 1 AND 22
  AND ((week <= 18 AND season_type = 'REG') OR (week >= 19 AND season_type = 'POST'))
  AND upper(trim(recent_team)) IN (SELECT raw FROM codes)
