-- Player rows of injury grid pages: each 'tr' div inside the 'divtable-mobile' grid is a row of
-- 'td' cells (trimmed); rows of six or more cells whose first cell names a position in
-- parentheses are kept and numbered in page order.
WITH g AS (
    SELECT page_id,
           regexp_extract(html,
               '(?is)<div\b[^>]*class="[^"]*\bdivtable-mobile\b[^"]*"[^>]*>(.*)$', 1) AS grid
    FROM stat_pages WHERE kind = 'injury'
), split AS (
    SELECT page_id,
           regexp_split_to_array(grid, '(?is)<div\b[^>]*class="[^"]*\btr\b[^"]*"[^>]*>')[2:] AS rows
    FROM g WHERE grid <> ''
), r AS (
    SELECT page_id, generate_subscripts(rows, 1) AS i, unnest(rows) AS row_html FROM split
), c AS (
    SELECT page_id, i,
           list_transform(regexp_extract_all(row_html,
               '(?is)<div\b[^>]*class="[^"]*\btd\b[^"]*"[^>]*>(.*?)</div>', 1),
               lambda c: regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(
                   regexp_replace(c, '(?s)<[^>]*>', '', 'g'),
                   '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
                   '&#x27;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g')) AS cells
    FROM r
), kept AS (
    SELECT page_id, i, cells, regexp_extract(cells[1], '\((QB|RB|WR|TE)\)', 1) AS position
    FROM c WHERE len(cells) >= 6 AND regexp_extract(cells[1], '\((QB|RB|WR|TE)\)', 1) <> ''
), grid_rows AS (
    SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY i) AS INTEGER) AS row_no,
           regexp_replace(split_part(cells[1], '(', 1), '^\s+|\s+$', '', 'g') AS player_name, position,
           cells[2] AS injury, cells[3] AS wed, cells[4] AS thu, cells[5] AS fri, cells[6] AS game
    FROM kept
)
SELECT page_id, row_no, player_name, position, injury, wed, thu, fri, game FROM grid_rows
