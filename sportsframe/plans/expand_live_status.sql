-- Live feed codes as game status and the same practice status for Wednesday to Friday:
-- 'injury-4' and 'injury-5' are out (4) and did not practise (3), 'injury-2' is questionable (2)
-- and limited (2), any other code or none is 5 for both.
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
), rec AS (
    SELECT page_id,
           CAST(row_number() OVER (PARTITION BY page_id ORDER BY line_no) AS INTEGER) AS rec_no,
           json_extract_string(line, '$.status') AS status
    FROM r
), coded AS (
    SELECT page_id, rec_no,
           CASE WHEN status IN ('injury-4', 'injury-5') THEN 4 WHEN status = 'injury-2' THEN 2
                ELSE 5 END AS game_status,
           CASE WHEN status IN ('injury-4', 'injury-5') THEN 3 WHEN status = 'injury-2' THEN 2
                ELSE 5 END AS practice
    FROM rec
)
SELECT page_id, rec_no, game_status, practice AS wed, practice AS thu, practice AS fri FROM coded
