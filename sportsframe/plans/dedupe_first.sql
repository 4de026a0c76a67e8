-- Best depth per season, week, canonical team, player and position.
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
)
SELECT season, week, c.team, full_name, position, min(TRY_CAST(depth_team AS INTEGER)) AS depth
FROM depth_charts d LEFT JOIN codes c ON upper(trim(d.club_code)) = c.raw_code
GROUP BY season, week, c.team, full_name, position
