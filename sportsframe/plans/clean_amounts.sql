-- Salary rows of the first table of each salary page: money text as numbers ('$' and ','
-- dropped) and percent text as fractions; unreadable or empty text gives null.
WITH t AS (
    SELECT page_id, regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table>', 1) AS tab
    FROM stat_pages WHERE kind = 'salary'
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
), raw AS (
    SELECT page_id, row_no,
           regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(
               regexp_replace(
                   regexp_extract_all(body_row, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1)[
                       list_position(headers, 'Total Value')],
                   '(?s)<[^>]*>', '', 'g'),
               '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
               '&#x27;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS total_value,
           regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(
               regexp_replace(
                   regexp_extract_all(body_row, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1)[
                       list_position(headers, 'APY')],
                   '(?s)<[^>]*>', '', 'g'),
               '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
               '&#x27;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS apy,
           regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(
               regexp_replace(
                   regexp_extract_all(body_row, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1)[
                       list_position(headers, 'Total Guaranteed')],
                   '(?s)<[^>]*>', '', 'g'),
               '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
               '&#x27;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS total_guaranteed,
           regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(
               regexp_replace(
                   regexp_extract_all(body_row, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1)[
                       list_position(headers, 'Avg. Guarantee/Year')],
                   '(?s)<[^>]*>', '', 'g'),
               '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
               '&#x27;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS avg_guarantee_per_year,
           regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(
               regexp_replace(
                   regexp_extract_all(body_row, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1)[
                       list_position(headers, '% Guaranteed')],
                   '(?s)<[^>]*>', '', 'g'),
               '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
               '&#x27;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS pct_guaranteed
    FROM cells
)
SELECT page_id, row_no,
       TRY_CAST(nullif(trim(regexp_replace(total_value, '[$,]', '', 'g')), '') AS DOUBLE) AS total_value,
       TRY_CAST(nullif(trim(regexp_replace(apy, '[$,]', '', 'g')), '') AS DOUBLE) AS apy,
       TRY_CAST(nullif(trim(regexp_replace(total_guaranteed, '[$,]', '', 'g')), '') AS DOUBLE) AS total_guaranteed,
       TRY_CAST(nullif(trim(regexp_replace(avg_guarantee_per_year, '[$,]', '', 'g')), '') AS DOUBLE) AS avg_guarantee_per_year,
       TRY_CAST(nullif(trim(replace(pct_guaranteed, '%', '')), '') AS DOUBLE) / 100.0 AS pct_guaranteed
FROM raw
