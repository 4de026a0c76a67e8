-- Kicker rows of the latest fetch of each kicker page for weeks 1 to 22: the name and code of
-- 'Name (CODE)', the team from the player's season roster (the latest row at or before the
-- week, else the earliest later one), or the page's code made canonical when none.
WITH codes(raw, code) AS (VALUES ('AMB', 'AMB'), ('BRP', 'BRP'), ('CHB', 'CHB'), ('DUN', 'DUN'),
    ('EWK', 'EWK'), ('FAL', 'FAL'), ('GLR', 'GLR'), ('HBY', 'HBY'), ('IRV', 'IRV'),
    ('JUF', 'JUF'), ('KPT', 'KPT'), ('LOW', 'LOW'), ('MIL', 'MIL'), ('NTH', 'NTH'),
    ('OAK', 'OAK'), ('PNC', 'PNC'), ('QHL', 'QHL'), ('RDW', 'RDW'), ('STB', 'STB'),
    ('THB', 'THB'), ('UPV', 'UPV'), ('WMR', 'WMR'), ('YAR', 'YAR'), ('ZPC', 'ZPC'),
    ('ASH', 'ASH'), ('BLK', 'BLK'), ('CRH', 'CRH'), ('DRF', 'DRF'), ('EMB', 'EMB'),
    ('FOX', 'FOX'), ('GRY', 'GRY'), ('HGM', 'HGM'), ('DRW', 'DRF'), ('HB', 'HBY'),
    ('JF', 'JUF'), ('KPO', 'KPT')),
latest AS (
    SELECT * FROM stat_pages WHERE kind = 'kicker'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), t AS (
    SELECT page_id, season, week, regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table>', 1) AS tab
    FROM latest WHERE week BETWEEN 1 AND 22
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
), cells_of AS (
    SELECT page_id, row_no, season, week, regexp_replace(cells[list_position(headers, 'Player')], '^\s+|\s+$', '', 'g') AS player,
           TRY_CAST(regexp_replace(cells[list_position(headers, 'FG')], '^\s+|\s+$', '', 'g') AS INTEGER) AS fg, TRY_CAST(regexp_replace(cells[list_position(headers, 'FGA')], '^\s+|\s+$', '', 'g') AS INTEGER) AS fga,
           TRY_CAST(nullif(regexp_replace(cells[list_position(headers, 'PCT')], '^\s+|\s+$', '', 'g'), '-') AS DOUBLE) AS pct,
           TRY_CAST(regexp_replace(cells[list_position(headers, 'FPTS')], '^\s+|\s+$', '', 'g') AS INTEGER) AS fpts
    FROM tables
), rows AS (
    SELECT page_id, row_no, season, week, fg, fga, pct, fpts,
           CASE WHEN regexp_matches(player, '(?s)^(.*) \(([^()]*)\)\s*$')
                THEN regexp_replace(regexp_extract(player, '(?s)^(.*) \(([^()]*)\)\s*$', 1), '^\s+|\s+$', '', 'g') ELSE player END
               AS player_name,
           (SELECT code FROM codes WHERE raw = upper(trim(
               CASE WHEN regexp_matches(player, '(?s)^(.*) \(([^()]*)\)\s*$') THEN regexp_extract(player, '(?s)^(.*) \(([^()]*)\)\s*$', 2) END)))
               AS page_team
    FROM cells_of
), roster AS (
    SELECT DISTINCT season AS r_season, player_name AS r_name, week AS r_week,
           (SELECT code FROM codes WHERE raw = upper(trim(team))) AS r_team
    FROM rosters
), best AS (
    SELECT * FROM rows LEFT JOIN roster ON r_season = season AND r_name = player_name
    QUALIFY row_number() OVER (
        PARTITION BY page_id, row_no
        ORDER BY coalesce(r_week <= week, false) DESC,
                 CASE WHEN r_week <= week THEN r_week ELSE -r_week END DESC NULLS LAST,
                 r_team DESC NULLS LAST) = 1
)
SELECT season, week, player_name, coalesce(r_team, page_team) AS team, fg, fga, pct, fpts
FROM best
