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
