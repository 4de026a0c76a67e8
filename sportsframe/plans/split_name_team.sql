-- Player cells of kicker and defence pages ('Name (TEAM)') split into name and team code.
-- Cells come from the first table of each page: header cells name the columns and every body
-- row is numbered from 1; cell text has tags removed, entities decoded and edge space trimmed.
WITH t AS (
    SELECT page_id, regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table>', 1) AS tab
    FROM stat_pages WHERE kind IN ('kicker', 'defense')
), parts AS (
    SELECT page_id,
           regexp_extract(tab, '(?is)<thead\b[^>]*>(.*?)</thead>', 1) AS head,
           regexp_extract(tab, '(?is)<tbody\b[^>]*>(.*?)</tbody>', 1) AS body,
           regexp_extract_all(tab, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS all_rows
    FROM t WHERE tab <> ''
), rows_of AS (
    SELECT page_id,
           CASE WHEN head <> '' THEN regexp_extract_all(head, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)[-1]
                ELSE all_rows[1] END AS head_row,
           CASE WHEN body <> '' THEN regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)
                ELSE all_rows[2:] END AS body_rows
    FROM parts
), cells AS (
    SELECT page_id,
           list_transform(regexp_extract_all(head_row, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1),
               lambda c: regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(
                   regexp_replace(c, '(?s)<[^>]*>', '', 'g'),
                   '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
                   '&#x27;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g')) AS headers,
           unnest(body_rows) AS body_row,
           generate_subscripts(body_rows, 1) AS row_no
    FROM rows_of
), player AS (
    SELECT page_id, row_no,
           regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(
               regexp_replace(
                   regexp_extract_all(body_row, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1)[
                       list_position(headers, 'Player')],
                   '(?s)<[^>]*>', '', 'g'),
               '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
               '&#x27;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS cell
    FROM cells
)
SELECT page_id, row_no,
       CASE WHEN regexp_matches(cell, '(?s)^(.*) \(([^()]*)\)\s*$')
            THEN regexp_replace(regexp_extract(cell, '(?s)^(.*) \(([^()]*)\)\s*$', 1),
                                '^\s+|\s+$', '', 'g')
            ELSE cell END AS name,
       CASE WHEN regexp_matches(cell, '(?s)^(.*) \(([^()]*)\)\s*$')
            THEN regexp_extract(cell, '(?s)^(.*) \(([^()]*)\)\s*$', 2) END AS team
FROM player
