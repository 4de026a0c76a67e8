-- Weekly passing yards and receptions as z-scores with the population deviation per position.
SELECT player_id, season, week,
       CASE WHEN passing_yards IS NULL THEN NULL
            WHEN coalesce(stddev_pop(passing_yards) OVER p, 0) = 0 THEN 0
            ELSE (passing_yards - avg(passing_yards) OVER p) / stddev_pop(passing_yards) OVER p
       END AS passing_yards_z,
       CASE WHEN receptions IS NULL THEN NULL
            WHEN coalesce(stddev_pop(receptions) OVER p, 0) = 0 THEN 0
            ELSE (receptions - avg(receptions) OVER p) / stddev_pop(receptions) OVER p
       END AS receptions_z
FROM player_stats
WINDOW p AS (PARTITION BY position_group)
