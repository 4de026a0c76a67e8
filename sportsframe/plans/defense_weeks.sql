-- Team-defence rows per season and week from the latest fetch of each defence page: the code in
-- 'Team Name (CODE)' made canonical, statistics as numbers, ROST as a fraction; a team repeated in
-- a season-week keeps its lowest Rank (then the earliest page and row).
WITH codes(raw, code) AS (VALUES ('AMB', 'AMB'), ('BRP', 'BRP'), ('CHB', 'CHB'), ('DUN', 'DUN'),
    ('EWK', 'EWK'), ('FAL', 'FAL'), ('GLR', 'GLR'), ('HBY', 'HBY'), ('IRV', 'IRV'),
    ('JUF', 'JUF'), ('KPT', 'KPT'), ('LOW', 'LOW'), ('MIL', 'MIL'), ('NTH', 'NTH'),
    ('OAK', 'OAK'), ('PNC', 'PNC'), ('QHL', 'QHL'), ('RDW', 'RDW'), ('STB', 'STB'),
    ('THB', 'THB'), ('UPV', 'UPV'), ('WMR', 'WMR'), ('YAR', 'YAR'), ('ZPC', 'ZPC'),
    ('ASH', 'ASH'), ('BLK', 'BLK'), ('CRH', 'CRH'), ('DRF', 'DRF'), ('EMB', 'EMB'),
    ('FOX', 'FOX'), ('GRY', 'GRY'), ('HGM', 'HGM'), ('DRW', 'DRF'), ('HB', 'HBY'),
    ('JF', 'JUF'), ('KPO', 'KPT')),
latest AS (
    SELECT * FROM stat_pages WHERE kind = 'defense'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), t AS (
    SELECT page_id, season, week, regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table>', 1) AS tab
    FROM latest
), parts AS (
    SELECT page_id, season, week,
           regexp_extract(tab, '(?is)<thead\b[^>]*>(.*?)</thead>', 1) AS head,
           regexp_extract(tab, '(?is)<tbody\b[^>]*>(.*?)</tbody>', 1) AS body,
           regexp_extract_all(tab, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS all_rows
    FROM t WHERE tab <> ''
), rows_of AS (
    SELECT page_id, season, week,
           CASE WHEN head <> '' THEN regexp_extract_all(head, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)[-1]
                ELSE all_rows[1] END AS head_row,
           CASE WHEN body <> '' THEN regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)
                ELSE all_rows[2:] END AS body_rows
    FROM parts
), body AS (
    SELECT page_id, season, week, head_row, unnest(body_rows) AS body_row,
           CAST(generate_subscripts(body_rows, 1) AS INTEGER) AS row_no
    FROM rows_of
), tables AS (
    SELECT page_id, season, week, row_no,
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
), rows AS (
    SELECT season, week, page_id, row_no,
           regexp_replace(cells[list_position(headers, 'Player')], '^\s+|\s+$', '', 'g') AS player,
           TRY_CAST(regexp_replace(cells[list_position(headers, 'Rank')], '^\s+|\s+$', '', 'g') AS INTEGER) AS rank,
           TRY_CAST(regexp_replace(cells[list_position(headers, 'SACK')], '^\s+|\s+$', '', 'g') AS INTEGER) AS sacks, TRY_CAST(regexp_replace(cells[list_position(headers, 'INT')], '^\s+|\s+$', '', 'g') AS INTEGER) AS ints,
           TRY_CAST(regexp_replace(cells[list_position(headers, 'FR')], '^\s+|\s+$', '', 'g') AS INTEGER) AS fr, TRY_CAST(regexp_replace(cells[list_position(headers, 'FF')], '^\s+|\s+$', '', 'g') AS INTEGER) AS ff,
           TRY_CAST(regexp_replace(cells[list_position(headers, 'DEF TD')], '^\s+|\s+$', '', 'g') AS INTEGER) AS def_td, TRY_CAST(regexp_replace(cells[list_position(headers, 'SFTY')], '^\s+|\s+$', '', 'g') AS INTEGER) AS safety,
           TRY_CAST(regexp_replace(cells[list_position(headers, 'FPTS/G')], '^\s+|\s+$', '', 'g') AS DOUBLE) AS fpts_g,
           TRY_CAST(nullif(trim(replace(cells[list_position(headers, 'ROST')], '%', '')), '') AS DOUBLE) / 100.0 AS rost
    FROM tables
), coded AS (
    SELECT rows.*, codes.code AS team
    FROM rows JOIN codes
      ON codes.raw = upper(trim(CASE WHEN regexp_matches(player, '(?s)^(.*) \(([^()]*)\)\s*$')
                                     THEN regexp_extract(player, '(?s)^(.*) \(([^()]*)\)\s*$', 2) END))
)
SELECT season, week, team, sacks, ints, fr, ff, def_td, safety, fpts_g, rost
FROM coded
QUALIFY row_number() OVER (PARTITION BY season, week, team
                           ORDER BY coalesce(rank, 2147483647), page_id, row_no) = 1
