-- Team names coded from 1 by first appearance (game day, game id, home before away).
WITH occ AS (
    SELECT home_team AS team, game_day, game_id, 0 AS side FROM scoreboard
    UNION ALL SELECT away_team, game_day, game_id, 1 FROM scoreboard
), first_seen AS (SELECT team, min((game_day, game_id, side)) AS f FROM occ GROUP BY team)
SELECT team, row_number() OVER (ORDER BY f, team)::INTEGER AS code FROM first_seen
