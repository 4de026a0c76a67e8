-- The coach of each team-week from the latest coach page of each season, weeks in charge read
-- from the remark, with last season's record of the same coach and week: the row with the same
-- team, else the row with the lowest team, else zeros; same_team = 1 only for the first.
WITH codes(raw, code) AS (VALUES ('AMB', 'AMB'), ('BRP', 'BRP'), ('CHB', 'CHB'), ('DUN', 'DUN'),
    ('EWK', 'EWK'), ('FAL', 'FAL'), ('GLR', 'GLR'), ('HBY', 'HBY'), ('IRV', 'IRV'),
    ('JUF', 'JUF'), ('KPT', 'KPT'), ('LOW', 'LOW'), ('MIL', 'MIL'), ('NTH', 'NTH'),
    ('OAK', 'OAK'), ('PNC', 'PNC'), ('QHL', 'QHL'), ('RDW', 'RDW'), ('STB', 'STB'),
    ('THB', 'THB'), ('UPV', 'UPV'), ('WMR', 'WMR'), ('YAR', 'YAR'), ('ZPC', 'ZPC'),
    ('ASH', 'ASH'), ('BLK', 'BLK'), ('CRH', 'CRH'), ('DRF', 'DRF'), ('EMB', 'EMB'),
    ('FOX', 'FOX'), ('GRY', 'GRY'), ('HGM', 'HGM'), ('DRW', 'DRF'), ('HB', 'HBY'),
    ('JF', 'JUF'), ('KPO', 'KPT')),
latest AS (
    SELECT * FROM (FROM stat_pages UNION ALL FROM page_updates) WHERE kind = 'coach'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), t AS (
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
), coach_rows AS (
    SELECT page_id, row_no, season, cells[1] AS coach,
           (SELECT code FROM codes WHERE raw = upper(trim(cells[2]))) AS team,
           TRY_CAST(regexp_replace(cells[3], '^\s+|\s+$', '', 'g') AS INTEGER) AS season_g,
           TRY_CAST(regexp_replace(cells[4], '^\s+|\s+$', '', 'g') AS INTEGER) AS season_w,
           TRY_CAST(regexp_replace(cells[5], '^\s+|\s+$', '', 'g') AS INTEGER) AS season_l,
           TRY_CAST(regexp_replace(cells[6], '^\s+|\s+$', '', 'g') AS INTEGER) AS season_t,
           TRY_CAST(regexp_replace(cells[7], '^\s+|\s+$', '', 'g') AS INTEGER) AS w_team_g,
           TRY_CAST(regexp_replace(cells[8], '^\s+|\s+$', '', 'g') AS INTEGER) AS w_team_w,
           TRY_CAST(regexp_replace(cells[9], '^\s+|\s+$', '', 'g') AS INTEGER) AS w_team_l,
           TRY_CAST(regexp_replace(cells[10], '^\s+|\s+$', '', 'g') AS INTEGER) AS w_team_t,
           TRY_CAST(regexp_replace(cells[11], '^\s+|\s+$', '', 'g') AS INTEGER) AS career_g,
           TRY_CAST(regexp_replace(cells[12], '^\s+|\s+$', '', 'g') AS INTEGER) AS career_w,
           TRY_CAST(regexp_replace(cells[13], '^\s+|\s+$', '', 'g') AS INTEGER) AS career_l,
           TRY_CAST(regexp_replace(cells[14], '^\s+|\s+$', '', 'g') AS INTEGER) AS career_t,
           TRY_CAST(regexp_replace(cells[15], '^\s+|\s+$', '', 'g') AS INTEGER) AS playoffs_g,
           TRY_CAST(regexp_replace(cells[16], '^\s+|\s+$', '', 'g') AS INTEGER) AS playoffs_w,
           TRY_CAST(regexp_replace(cells[17], '^\s+|\s+$', '', 'g') AS INTEGER) AS playoffs_l,
           TRY_CAST(regexp_replace(cells[18], '^\s+|\s+$', '', 'g') AS INTEGER) AS po_w_team_g,
           TRY_CAST(regexp_replace(cells[19], '^\s+|\s+$', '', 'g') AS INTEGER) AS po_w_team_w,
           TRY_CAST(regexp_replace(cells[20], '^\s+|\s+$', '', 'g') AS INTEGER) AS po_w_team_l,
           TRY_CAST(regexp_replace(cells[21], '^\s+|\s+$', '', 'g') AS INTEGER) AS po_career_g,
           TRY_CAST(regexp_replace(cells[22], '^\s+|\s+$', '', 'g') AS INTEGER) AS po_career_w,
           TRY_CAST(regexp_replace(cells[23], '^\s+|\s+$', '', 'g') AS INTEGER) AS po_career_l,
           lower(coalesce(cells[list_position(headers, 'Remark')], '')) AS r,
           nullif(regexp_extract(coalesce(cells[list_position(headers, 'Remark')], ''), '^\s*(\S+)', 1), '') AS word
    FROM tables
), words AS (
    SELECT page_id, word, row_number() OVER (PARTITION BY page_id ORDER BY min(row_no)) AS code
    FROM coach_rows WHERE word IS NOT NULL GROUP BY page_id, word
), ranged AS (
    SELECT c.*, coalesce(code, 0) AS remark, TRY_CAST(regexp_extract(r, '(\d+)', 1) AS INTEGER) AS n
    FROM coach_rows c LEFT JOIN words USING (page_id, word)
), weeks AS (
    SELECT ranged.*, CAST(w.week AS INTEGER) AS week
    FROM ranged, range(
        CASE WHEN contains(r, 'interim') AND n IS NOT NULL THEN n + 1 ELSE 1 END,
        CASE WHEN contains(r, 'interim') AND n IS NOT NULL THEN 22
             WHEN contains(r, 'fired') AND n IS NOT NULL THEN n ELSE 22 END + 1) AS w(week)
    QUALIFY row_number() OVER (PARTITION BY season, w.week, team, coach ORDER BY row_no, page_id) = 1
), prev AS (
    SELECT * REPLACE (season + 1 AS season) FROM weeks
), tier1 AS (
    SELECT * FROM prev
    QUALIFY row_number() OVER (PARTITION BY season, week, coach, team ORDER BY season_g NULLS FIRST, season_w NULLS FIRST, season_l NULLS FIRST, season_t NULLS FIRST, w_team_g NULLS FIRST, w_team_w NULLS FIRST, w_team_l NULLS FIRST, w_team_t NULLS FIRST, career_g NULLS FIRST, career_w NULLS FIRST, career_l NULLS FIRST, career_t NULLS FIRST, playoffs_g NULLS FIRST, playoffs_w NULLS FIRST, playoffs_l NULLS FIRST, po_w_team_g NULLS FIRST, po_w_team_w NULLS FIRST, po_w_team_l NULLS FIRST, po_career_g NULLS FIRST, po_career_w NULLS FIRST, po_career_l NULLS FIRST) = 1
), tier2 AS (
    SELECT * FROM prev
    QUALIFY row_number() OVER (PARTITION BY season, week, coach
                               ORDER BY team NULLS LAST, season_g NULLS FIRST, season_w NULLS FIRST, season_l NULLS FIRST, season_t NULLS FIRST, w_team_g NULLS FIRST, w_team_w NULLS FIRST, w_team_l NULLS FIRST, w_team_t NULLS FIRST, career_g NULLS FIRST, career_w NULLS FIRST, career_l NULLS FIRST, career_t NULLS FIRST, playoffs_g NULLS FIRST, playoffs_w NULLS FIRST, playoffs_l NULLS FIRST, po_w_team_g NULLS FIRST, po_w_team_w NULLS FIRST, po_w_team_l NULLS FIRST, po_career_g NULLS FIRST, po_career_w NULLS FIRST, po_career_l NULLS FIRST) = 1
), carried AS (
    SELECT w.season, w.week, w.team, w.coach,
           coalesce(CASE WHEN t1.coach IS NOT NULL THEN t1.season_w ELSE t2.season_w END, 0)
               AS prev_season_w,
           coalesce(CASE WHEN t1.coach IS NOT NULL THEN t1.season_l ELSE t2.season_l END, 0)
               AS prev_season_l,
           coalesce(CASE WHEN t1.coach IS NOT NULL THEN t1.career_w ELSE t2.career_w END, 0)
               AS prev_career_w,
           coalesce(CASE WHEN t1.coach IS NOT NULL THEN t1.remark ELSE t2.remark END, 0)
               AS prev_remark,
           CASE WHEN t1.coach IS NOT NULL THEN 1 ELSE 0 END AS same_team
    FROM weeks w
    LEFT JOIN tier1 t1 ON t1.season = w.season AND t1.week = w.week AND t1.coach = w.coach
                      AND t1.team = w.team
    LEFT JOIN tier2 t2 ON t2.season = w.season AND t2.week = w.week AND t2.coach = w.coach
)
SELECT season, week, team, coach, prev_season_w, prev_season_l, prev_career_w, prev_remark, same_team
FROM carried
