-- Final games train, all others (null status included) are predicted.
SELECT game_id, game_status,
       CASE WHEN game_status IS NOT DISTINCT FROM 'Final' THEN 'train' ELSE 'predict' END AS split
FROM scoreboard
