-- Odds a/b from 'a-b' morning lines (0 otherwise) and weight 10 ln(1 + 1/odds).
WITH p AS (
    SELECT entry_id, string_split(morning_line, '-') AS parts FROM race_entries
), o AS (
    SELECT entry_id,
           CASE WHEN len(parts) = 2
                 AND TRY_CAST(trim(parts[2]) AS DOUBLE) <> 0
                 AND TRY_CAST(trim(parts[1]) AS DOUBLE) IS NOT NULL
                THEN TRY_CAST(trim(parts[1]) AS DOUBLE) / TRY_CAST(trim(parts[2]) AS DOUBLE)
                ELSE 0 END AS odds
    FROM p
)
SELECT entry_id, odds, CASE WHEN odds > 0 THEN 10 * ln(1 + 1 / odds) ELSE 0 END AS weight FROM o
