-- Schedule nulls filled with constants.
SELECT game_id, coalesce(temp, -1) AS temp, coalesce(wind, -1) AS wind,
       coalesce(roof, 'unknown') AS roof, coalesce(surface, 'unknown') AS surface,
       coalesce(home_score, 0) AS home_score, coalesce(away_score, 0) AS away_score
FROM schedules
