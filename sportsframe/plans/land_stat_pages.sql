-- The latest fetch of each url (ties to the greatest page id) with a flag saying whether the
-- page holds the structure its kind is read from: a table, an injury grid or a script feed.
WITH latest AS (
    SELECT * FROM stat_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), checked AS (
    SELECT *,
           CASE WHEN kind IN ('kicker', 'defense', 'salary', 'coach', 'downs')
                    THEN regexp_matches(html, '(?is)<table\b.*</table>')
                WHEN kind = 'injury'
                    THEN regexp_matches(html, '(?is)<div\b[^>]*class="[^"]*\bdivtable-mobile\b')
                WHEN kind = 'injury_live'
                    THEN regexp_matches(html, '(?is)<script\b[^>]*>.*\{.*"alt".*</script>')
                ELSE false END AS valid
    FROM latest
)
SELECT url, page_id, kind, season, week, season_type, fetched_at, valid FROM checked
