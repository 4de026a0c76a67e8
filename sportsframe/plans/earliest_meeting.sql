-- Lowest round (and slot) where two seeded teams of a season can meet.
WITH ss AS (SELECT DISTINCT s.season, t.game_round, t.game_slot, s.team_id
            FROM cbb_seeds s JOIN seed_slots t ON s.seed = t.seed)
SELECT a.season, a.team_id AS team_1, b.team_id AS team_2,
       min(a.game_round) AS game_round, arg_min(a.game_slot, a.game_round) AS game_slot
FROM ss a JOIN ss b ON a.season = b.season AND a.game_round = b.game_round
                   AND a.game_slot = b.game_slot AND a.team_id <> b.team_id
GROUP BY a.season, a.team_id, b.team_id
