-- Distinct raw team texts with canonical code and alphabetical id 1..32.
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
), raws AS (
    SELECT recent_team AS raw FROM player_stats UNION SELECT opponent_team FROM player_stats
    UNION SELECT home_team FROM schedules UNION SELECT away_team FROM schedules
    UNION SELECT club_code FROM depth_charts UNION SELECT team FROM rosters
), ids AS (SELECT team, row_number() OVER (ORDER BY team) AS team_id
           FROM (SELECT DISTINCT team FROM codes))
SELECT r.raw, c.team, i.team_id::INTEGER AS team_id
FROM raws r LEFT JOIN codes c ON upper(trim(r.raw)) = c.raw_code LEFT JOIN ids i ON c.team = i.team
WHERE r.raw IS NOT NULL
