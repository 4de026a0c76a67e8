-- The current row of each player-week after the whole feed has streamed in: the latest load,
-- then the greatest points (nulls last).
WITH distinct_rows AS (SELECT DISTINCT * FROM player_stats),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY player_id, season, week) AS versions,
           row_number() OVER (PARTITION BY player_id, season, week
                              ORDER BY loaded_at DESC NULLS LAST,
                                       fantasy_points_ppr IS NOT NULL DESC,
                                       fantasy_points_ppr DESC NULLS LAST) AS rn
    FROM distinct_rows
)
SELECT player_id, season, week, fantasy_points_ppr, loaded_at FROM ranked WHERE rn = 1
