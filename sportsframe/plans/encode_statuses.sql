-- Practice status (Full 1, Limited 2, DNP 3, '--' 4, else 5) and game status after removing
-- dates and opponents (Playing or '--' 1, Questionable 2, Doubtful 3, Out 4, else 5) of grid rows.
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
), cleaned AS (
    SELECT page_id, row_no,
           regexp_replace(wed, '^\s+|\s+$', '', 'g') AS wed,
           regexp_replace(thu, '^\s+|\s+$', '', 'g') AS thu,
           regexp_replace(fri, '^\s+|\s+$', '', 'g') AS fri,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(game,
               '\(\d\d/\d\d\)', '', 'g'), '@ [A-Za-z]+', '', 'g'), 'vs [A-Za-z]+', '', 'g'),
               '^\s+|\s+$', '', 'g') AS game
    FROM grid_rows
)
SELECT page_id, row_no,
       CASE wed WHEN 'Full' THEN 1 WHEN 'Limited' THEN 2 WHEN 'DNP' THEN 3 WHEN '--' THEN 4
                ELSE 5 END AS wed,
       CASE thu WHEN 'Full' THEN 1 WHEN 'Limited' THEN 2 WHEN 'DNP' THEN 3 WHEN '--' THEN 4
                ELSE 5 END AS thu,
       CASE fri WHEN 'Full' THEN 1 WHEN 'Limited' THEN 2 WHEN 'DNP' THEN 3 WHEN '--' THEN 4
                ELSE 5 END AS fri,
       CASE game WHEN 'Playing' THEN 1 WHEN '--' THEN 1 WHEN 'Questionable' THEN 2
                WHEN 'Doubtful' THEN 3 WHEN 'Out' THEN 4 ELSE 5 END AS game_status
FROM cleaned
