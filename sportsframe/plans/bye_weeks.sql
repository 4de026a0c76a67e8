-- Weeks 1-18 in which a team playing that season has no game.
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
), sides AS (
    SELECT s.season, s.week, c.team FROM schedules s JOIN codes c ON upper(trim(s.home_team)) = c.raw_code
    UNION ALL
    SELECT s.season, s.week, c.team FROM schedules s JOIN codes c ON upper(trim(s.away_team)) = c.raw_code
), teams AS (SELECT DISTINCT season, team FROM sides)
SELECT t.season, t.team, w.week
FROM teams t CROSS JOIN range(1, 19) w(week)
WHERE NOT EXISTS (SELECT 1 FROM sides s WHERE s.season = t.season AND s.team = t.team AND s.week = w.week)
