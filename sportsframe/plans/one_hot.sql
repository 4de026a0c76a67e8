-- One indicator per position level.
SELECT player_id, season, week,
       coalesce((position_group = 'QB')::int, 0) AS is_QB,
       coalesce((position_group = 'RB')::int, 0) AS is_RB,
       coalesce((position_group = 'WR')::int, 0) AS is_WR,
       coalesce((position_group = 'TE')::int, 0) AS is_TE
FROM player_stats
