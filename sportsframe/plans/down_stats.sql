-- Previous season's first downs and third- and fourth-down rates per team from the latest fetch
-- of each downs page: the team cell cut at its glued suffix and matched by full or city name;
-- every team-season seen, and the season after it, with zeros when there is no previous page.
WITH codes(raw, code) AS (VALUES ('AMB', 'AMB'), ('BRP', 'BRP'), ('CHB', 'CHB'), ('DUN', 'DUN'),
    ('EWK', 'EWK'), ('FAL', 'FAL'), ('GLR', 'GLR'), ('HBY', 'HBY'), ('IRV', 'IRV'),
    ('JUF', 'JUF'), ('KPT', 'KPT'), ('LOW', 'LOW'), ('MIL', 'MIL'), ('NTH', 'NTH'),
    ('OAK', 'OAK'), ('PNC', 'PNC'), ('QHL', 'QHL'), ('RDW', 'RDW'), ('STB', 'STB'),
    ('THB', 'THB'), ('UPV', 'UPV'), ('WMR', 'WMR'), ('YAR', 'YAR'), ('ZPC', 'ZPC'),
    ('ASH', 'ASH'), ('BLK', 'BLK'), ('CRH', 'CRH'), ('DRF', 'DRF'), ('EMB', 'EMB'),
    ('FOX', 'FOX'), ('GRY', 'GRY'), ('HGM', 'HGM'), ('DRW', 'DRF'), ('HB', 'HBY'),
    ('JF', 'JUF'), ('KPO', 'KPT')),
latest AS (
    SELECT * FROM stat_pages WHERE kind = 'downs'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), names(name, code) AS (VALUES ('AMBERFIELD OTTERS', 'AMB'), ('AMBERFIELD', 'AMB'),
    ('BRAMPORT COMETS', 'BRP'), ('BRAMPORT', 'BRP'), ('COLD HARBOR FALCONS', 'CHB'),
    ('COLD HARBOR', 'CHB'), ('DUNMORE BADGERS', 'DUN'), ('DUNMORE', 'DUN'),
    ('EASTWICK STALLIONS', 'EWK'), ('EASTWICK', 'EWK'), ('FALLOWMERE HERONS', 'FAL'),
    ('FALLOWMERE', 'FAL'), ('GLENROCK MINERS', 'GLR'), ('GLENROCK', 'GLR'),
    ('HOLLIS BAY PILOTS', 'HBY'), ('HOLLIS BAY', 'HBY'), ('IRONVALE WOLVES', 'IRV'),
    ('IRONVALE', 'IRV'), ('JUNIPER FALLS TIDES', 'JUF'), ('JUNIPER FALLS', 'JUF'),
    ('KESTREL POINT RANGERS', 'KPT'), ('KESTREL POINT', 'KPT'), ('LOWMARSH OWLS', 'LOW'),
    ('LOWMARSH', 'LOW'), ('MILLBROOK LYNX', 'MIL'), ('MILLBROOK', 'MIL'),
    ('NORTHGATE BISON', 'NTH'), ('NORTHGATE', 'NTH'), ('OAKHURST HORNETS', 'OAK'),
    ('OAKHURST', 'OAK'), ('PINECREST STORM', 'PNC'), ('PINECREST', 'PNC'),
    ('QUARRY HILL KNIGHTS', 'QHL'), ('QUARRY HILL', 'QHL'), ('REDWATER GULLS', 'RDW'),
    ('REDWATER', 'RDW'), ('STONEBRIDGE FOXES', 'STB'), ('STONEBRIDGE', 'STB'),
    ('THORNBURY RAPTORS', 'THB'), ('THORNBURY', 'THB'), ('UPPER VALE ANCHORS', 'UPV'),
    ('UPPER VALE', 'UPV'), ('WESTMARCH HAWKS', 'WMR'), ('WESTMARCH', 'WMR'),
    ('YARROW VIPERS', 'YAR'), ('YARROW', 'YAR'), ('ZEPHYR CITY TITANS', 'ZPC'),
    ('ZEPHYR CITY', 'ZPC'), ('ASHDOWN MOOSE', 'ASH'), ('ASHDOWN', 'ASH'),
    ('BLACKMOOR RAVENS', 'BLK'), ('BLACKMOOR', 'BLK'), ('CRESTHAVEN COUGARS', 'CRH'),
    ('CRESTHAVEN', 'CRH'), ('DRIFTWOOD PIONEERS', 'DRF'), ('DRIFTWOOD', 'DRF'),
    ('EMBERLY SENTINELS', 'EMB'), ('EMBERLY', 'EMB'), ('FOXBURY JETS', 'FOX'),
    ('FOXBURY', 'FOX'), ('GREYSTONE MUSTANGS', 'GRY'), ('GREYSTONE', 'GRY'),
    ('HIGHMERE DRAKES', 'HGM'), ('HIGHMERE', 'HGM')),
t AS (
    SELECT page_id, season, regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table>', 1) AS tab
    FROM latest
), parts AS (
    SELECT page_id, season,
           regexp_extract(tab, '(?is)<thead\b[^>]*>(.*?)</thead>', 1) AS head,
           regexp_extract(tab, '(?is)<tbody\b[^>]*>(.*?)</tbody>', 1) AS body,
           regexp_extract_all(tab, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS all_rows
    FROM t WHERE tab <> ''
), rows_of AS (
    SELECT page_id, season,
           CASE WHEN head <> '' THEN regexp_extract_all(head, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)[-1]
                ELSE all_rows[1] END AS head_row,
           CASE WHEN body <> '' THEN regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)
                ELSE all_rows[2:] END AS body_rows
    FROM parts
), body AS (
    SELECT page_id, season, head_row, unnest(body_rows) AS body_row,
           CAST(generate_subscripts(body_rows, 1) AS INTEGER) AS row_no
    FROM rows_of
), tables AS (
    SELECT page_id, season, row_no,
           list_transform(regexp_extract_all(head_row, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1),
               lambda c: regexp_replace(replace(replace(replace(replace(replace(replace(replace(
                   replace(regexp_replace(c, '(?s)<[^>]*>', '', 'g'),
                   '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
                   '&#x27;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g')) AS headers,
           list_transform(regexp_extract_all(body_row, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1),
               lambda c: regexp_replace(replace(replace(replace(replace(replace(replace(replace(
                   replace(regexp_replace(c, '(?s)<[^>]*>', '', 'g'),
                   '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
                   '&#x27;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g')) AS cells
    FROM body
), vals AS (
    SELECT season,
           (SELECT code FROM names WHERE name = upper(trim(
               CASE WHEN regexp_matches(cells[1], '^(.*?[a-z])[A-Z].*$')
                    THEN regexp_extract(cells[1], '^(.*?[a-z])[A-Z].*$', 1) ELSE cells[1] END)))
               AS team,
           TRY_CAST(regexp_replace(cells[2], '^\s+|\s+$', '', 'g') AS INTEGER) AS tot_fds,
           TRY_CAST(regexp_replace(cells[3], '^\s+|\s+$', '', 'g') AS INTEGER) AS rush_fds,
           TRY_CAST(regexp_replace(cells[4], '^\s+|\s+$', '', 'g') AS INTEGER) AS pass_fds,
           TRY_CAST(regexp_replace(cells[5], '^\s+|\s+$', '', 'g') AS INTEGER) AS pen_fds,
           TRY_CAST(regexp_replace(cells[9], '^\s+|\s+$', '', 'g') AS DOUBLE) AS pct_tde,
           TRY_CAST(regexp_replace(cells[12], '^\s+|\s+$', '', 'g') AS DOUBLE) AS pct_fde
    FROM tables
), per_team AS (
    SELECT * FROM vals WHERE team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, team ORDER BY tot_fds NULLS FIRST, rush_fds NULLS FIRST, pass_fds NULLS FIRST, pen_fds NULLS FIRST, pct_tde NULLS FIRST, pct_fde NULLS FIRST) = 1
), keys AS (
    SELECT season, team FROM per_team UNION SELECT season + 1, team FROM per_team
)
SELECT k.season, k.team,
       coalesce(p.tot_fds, 0) AS tot_fds,
       coalesce(p.rush_fds, 0) AS rush_fds,
       coalesce(p.pass_fds, 0) AS pass_fds,
       coalesce(p.pen_fds, 0) AS pen_fds,
       coalesce(p.pct_tde, 0) AS pct_tde,
       coalesce(p.pct_fde, 0) AS pct_fde
FROM keys k LEFT JOIN per_team p ON p.season + 1 = k.season AND p.team = k.team
