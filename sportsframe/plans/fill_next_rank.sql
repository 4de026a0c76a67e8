-- Missing depth becomes the team-week-position maximum plus one, or 1.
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
), d AS (
    SELECT season, week, c.team, position, full_name, TRY_CAST(depth_team AS INTEGER) AS depth
    FROM depth_charts x LEFT JOIN codes c ON upper(trim(x.club_code)) = c.raw_code
)
SELECT season, week, team, position, full_name,
       coalesce(depth, max(depth) OVER (PARTITION BY season, week, team, position) + 1, 1) AS depth
FROM d
