-- Injury codes 1 to 70: grid labels (label mode) and live descriptions (free-text mode, where the
-- text becomes, scanning the vocabulary in order, each term it contains case-blind) are coded by
-- the special cases, then by their position in the ordered vocabulary, else the last code.
WITH vocabulary AS (
    SELECT ['Knee', 'Right Wrist', 'Hip', 'Hamstring', 'Achilles', 'Thigh', 'Quadricep', 'Foot',
            'Toe', 'Ankle', 'Abdomen', 'Rib', 'Back', 'Calf', 'Pectoral', 'Groin', 'Oblique',
            'Left Hand', 'Right Hand', 'Right Thumb', 'Right Finger', 'Left Finger',
            'Right Shoulder', 'Left Shoulder', 'Right Forearm', 'Right Arm (laceration',
            'Right Elbow', 'Right Biceps', 'Collarbone', 'Calf, Quadricep', 'Chest, Pectoral',
            'Ankle, Left Hand', 'Right Wrist, Shin', 'Right Shoulder,chest',
            'Left Wrist, Left Shoulder', 'Right Wrist, Left Biceps',
            'Left Shoulder, Right Elbow', 'Right Shoulder, Right Elbow',
            'Right Shoulder,left Finger', 'Left Thumb,quadricep', 'Left Shoulder,knee',
            'Left Shoulder,quadricep', 'Knee, Hamstring', 'Achilles, Knee', 'Right Wrist, Knee',
            'Back, Knee', 'Back, Foot', 'Ankle,ribs', 'Ankle, Hip', 'Ankle, Thigh',
            'Ankle,foot', 'Calf, Achilles', 'Heel, Left Elbow', 'Ankle, Coaching Decision',
            'Neck,right Finger', 'Left Hand, Concussion', 'Concussion, Left Finger',
            'Ankle,concussion', 'Concussion,right Shoulder, Rib', 'Concussion', 'Neck', 'Tooth',
            'Illness', 'Coach''s Decision', 'Gameday Concussion Protocol Evaluation'] AS terms
), grid AS (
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
), feed AS (
    -- Records of the JSON feed lines inside the scripts of live injury pages, numbered in page order.
    -- A line is a record when, trimmed and without a trailing comma, it starts with '{', parses as
    -- JSON and has an 'alt' value.
    WITH s AS (
        SELECT page_id,
               string_split(array_to_string(
                   regexp_extract_all(html, '(?is)<script\b[^>]*>(.*?)</script>', 1), chr(10)),
                   chr(10)) AS lines
        FROM stat_pages WHERE kind = 'injury_live'
    ), l AS (
        SELECT page_id, generate_subscripts(lines, 1) AS line_no,
               regexp_replace(regexp_replace(unnest(lines), '^\s+|\s+$', '', 'g'), ',$', '') AS line
        FROM s
    ), r AS (
        SELECT page_id, line_no, line FROM l
        WHERE starts_with(line, '{') AND json_valid(line)
          AND json_extract_string(line, '$.alt') IS NOT NULL
    )
    SELECT page_id,
           CAST(row_number() OVER (PARTITION BY page_id ORDER BY line_no) AS INTEGER) AS rec_no,
           json_extract_string(line, '$.alt') AS player_name,
           json_extract_string(line, '$.position') AS position,
           json_extract_string(line, '$.status') AS status,
           json_extract_string(line, '$.description') AS description
    FROM r
), labels AS (
    SELECT page_id, row_no, injury AS raw, replace(replace(replace(injury, 'Ribs', 'Rib'), 'Hamstring, Knee', 'Knee, Hamstring'), 'Right Elbow, Right Shoulder', 'Right Shoulder, Right Elbow') AS t FROM grid
), texts AS (
    SELECT page_id, rec_no AS row_no, description AS raw,
           list_reduce(terms, lambda acc, term:
               CASE WHEN contains(lower(acc), lower(term)) THEN term ELSE acc END,
               replace(replace(replace(description, 'Ribs', 'Rib'), 'Hamstring, Knee', 'Knee, Hamstring'), 'Right Elbow, Right Shoulder', 'Right Shoulder, Right Elbow')) AS t
    FROM feed, vocabulary
)
SELECT page_id, row_no,
       CASE WHEN raw IS NULL THEN 70
                WHEN starts_with(t, 'Player Was Ill') THEN 66
                WHEN contains(t, 'Rest') THEN 67
                WHEN contains(t, 'Personal') THEN 68
                WHEN contains(t, 'Returning From Suspension') THEN 69
                WHEN list_position(terms, t) > 0 THEN list_position(terms, t)
                ELSE 70 END AS injury_code
FROM labels, vocabulary
UNION ALL
SELECT page_id, row_no,
       CASE WHEN raw IS NULL THEN 70
                WHEN starts_with(t, 'Player Was Ill') THEN 66
                WHEN contains(t, 'Rest') THEN 67
                WHEN contains(t, 'Personal') THEN 68
                WHEN contains(t, 'Returning From Suspension') THEN 69
                WHEN list_position(terms, t) > 0 THEN list_position(terms, t)
                ELSE 70 END AS injury_code
FROM texts, vocabulary
