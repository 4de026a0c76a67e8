-- Rows of the two-level-header tables of coach and downs pages: the second header row names
-- the columns, suffixed by zero-based position (coach 2-5 _season, 6-9 and 17-19 _w_team,
-- 10-13 and 20-22 _career, 14-16 _playoffs; downs 1-5 _fds, 6-8 _tde, 9-11 _fde), and a name
-- that repeats an earlier one also gets _<position>.
WITH t AS (
    SELECT page_id, kind, regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table>', 1) AS tab
    FROM stat_pages WHERE kind IN ('coach', 'downs')
), parts AS (
    SELECT page_id, kind,
           regexp_extract(tab, '(?is)<thead\b[^>]*>(.*?)</thead>', 1) AS head,
           regexp_extract(tab, '(?is)<tbody\b[^>]*>(.*?)</tbody>', 1) AS body,
           regexp_extract_all(tab, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS all_rows
    FROM t WHERE tab <> ''
), rows_of AS (
    SELECT page_id, kind,
           CASE WHEN head <> '' THEN regexp_extract_all(head, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)[-1]
                ELSE all_rows[1] END AS head_row,
           CASE WHEN body <> '' THEN regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)
                ELSE all_rows[2:] END AS body_rows
    FROM parts
), body AS (
    SELECT page_id, kind, head_row, unnest(body_rows) AS body_row,
           CAST(generate_subscripts(body_rows, 1) AS INTEGER) AS row_no
    FROM rows_of
), tables AS (
    SELECT page_id, kind, row_no,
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
), suffixed AS (
    SELECT page_id, row_no, cells,
           CASE kind
               WHEN 'coach' THEN list_transform(headers, lambda n, i: CASE WHEN i - 1 BETWEEN 2 AND 5 THEN n || '_season' WHEN i - 1 BETWEEN 6 AND 9 THEN n || '_w_team' WHEN i - 1 BETWEEN 17 AND 19 THEN n || '_w_team' WHEN i - 1 BETWEEN 10 AND 13 THEN n || '_career' WHEN i - 1 BETWEEN 20 AND 22 THEN n || '_career' WHEN i - 1 BETWEEN 14 AND 16 THEN n || '_playoffs' ELSE n END)
               WHEN 'downs' THEN list_transform(headers, lambda n, i: CASE WHEN i - 1 BETWEEN 1 AND 5 THEN n || '_fds' WHEN i - 1 BETWEEN 6 AND 8 THEN n || '_tde' WHEN i - 1 BETWEEN 9 AND 11 THEN n || '_fde' ELSE n END)
               ELSE headers END AS base
    FROM tables
)
SELECT page_id, row_no,
       list_transform(base, lambda n, i:
           CASE WHEN i > 1 AND list_position(base[1:i - 1], n) > 0 THEN n || '_' || (i - 1)
                ELSE n END) AS names,
       cells
FROM suffixed
