-- Offensive and defensive line ranks per year and canonical team (lower rank kept).
WITH names(name, team) AS (VALUES
        ('AMBERFIELD OTTERS', 'AMB'),
        ('AMBERFIELD', 'AMB'),
        ('BRAMPORT COMETS', 'BRP'),
        ('BRAMPORT', 'BRP'),
        ('COLD HARBOR FALCONS', 'CHB'),
        ('COLD HARBOR', 'CHB'),
        ('DUNMORE BADGERS', 'DUN'),
        ('DUNMORE', 'DUN'),
        ('EASTWICK STALLIONS', 'EWK'),
        ('EASTWICK', 'EWK'),
        ('FALLOWMERE HERONS', 'FAL'),
        ('FALLOWMERE', 'FAL'),
        ('GLENROCK MINERS', 'GLR'),
        ('GLENROCK', 'GLR'),
        ('HOLLIS BAY PILOTS', 'HBY'),
        ('HOLLIS BAY', 'HBY'),
        ('IRONVALE WOLVES', 'IRV'),
        ('IRONVALE', 'IRV'),
        ('JUNIPER FALLS TIDES', 'JUF'),
        ('JUNIPER FALLS', 'JUF'),
        ('KESTREL POINT RANGERS', 'KPT'),
        ('KESTREL POINT', 'KPT'),
        ('LOWMARSH OWLS', 'LOW'),
        ('LOWMARSH', 'LOW'),
        ('MILLBROOK LYNX', 'MIL'),
        ('MILLBROOK', 'MIL'),
        ('NORTHGATE BISON', 'NTH'),
        ('NORTHGATE', 'NTH'),
        ('OAKHURST HORNETS', 'OAK'),
        ('OAKHURST', 'OAK'),
        ('PINECREST STORM', 'PNC'),
        ('PINECREST', 'PNC'),
        ('QUARRY HILL KNIGHTS', 'QHL'),
        ('QUARRY HILL', 'QHL'),
        ('REDWATER GULLS', 'RDW'),
        ('REDWATER', 'RDW'),
        ('STONEBRIDGE FOXES', 'STB'),
        ('STONEBRIDGE', 'STB'),
        ('THORNBURY RAPTORS', 'THB'),
        ('THORNBURY', 'THB'),
        ('UPPER VALE ANCHORS', 'UPV'),
        ('UPPER VALE', 'UPV'),
        ('WESTMARCH HAWKS', 'WMR'),
        ('WESTMARCH', 'WMR'),
        ('YARROW VIPERS', 'YAR'),
        ('YARROW', 'YAR'),
        ('ZEPHYR CITY TITANS', 'ZPC'),
        ('ZEPHYR CITY', 'ZPC'),
        ('ASHDOWN MOOSE', 'ASH'),
        ('ASHDOWN', 'ASH'),
        ('BLACKMOOR RAVENS', 'BLK'),
        ('BLACKMOOR', 'BLK'),
        ('CRESTHAVEN COUGARS', 'CRH'),
        ('CRESTHAVEN', 'CRH'),
        ('DRIFTWOOD PIONEERS', 'DRF'),
        ('DRIFTWOOD', 'DRF'),
        ('EMBERLY SENTINELS', 'EMB'),
        ('EMBERLY', 'EMB'),
        ('FOXBURY JETS', 'FOX'),
        ('FOXBURY', 'FOX'),
        ('GREYSTONE MUSTANGS', 'GRY'),
        ('GREYSTONE', 'GRY'),
        ('HIGHMERE DRAKES', 'HGM'),
        ('HIGHMERE', 'HGM')
), r AS (
    SELECT year, side, rank, n.team FROM line_ranks l JOIN names n ON upper(trim(l.team)) = n.name
), o AS (SELECT year, team, min(rank) AS offense_rank FROM r WHERE side = 'offense' GROUP BY ALL),
   d AS (SELECT year, team, min(rank) AS defense_rank FROM r WHERE side = 'defense' GROUP BY ALL)
SELECT coalesce(o.year, d.year) AS year, coalesce(o.team, d.team) AS team, offense_rank, defense_rank
FROM o FULL OUTER JOIN d ON o.year = d.year AND o.team = d.team
