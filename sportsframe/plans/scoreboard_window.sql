-- Games from 13 days before to 1 day after 2025-02-20.
SELECT game_id, TRY_CAST(game_day AS DATE) AS game_day, game_status,
       CASE WHEN game_status IS NOT DISTINCT FROM 'Final' THEN 'train' ELSE 'predict' END AS split
FROM scoreboard
WHERE TRY_CAST(game_day AS DATE) BETWEEN DATE '2025-02-07' AND DATE '2025-02-21'
