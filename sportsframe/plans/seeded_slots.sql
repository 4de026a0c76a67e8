-- Bracket slots of each season's field with the seed replaced by its team.
SELECT DISTINCT s.season, s.seed, t.game_round, t.game_slot, s.team_id
FROM cbb_seeds s JOIN seed_slots t ON s.seed = t.seed
