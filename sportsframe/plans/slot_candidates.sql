-- Teams that can reach each season's round and slot, in seed-label order.
WITH ss AS (SELECT DISTINCT s.season, s.seed, t.game_round, t.game_slot, s.team_id
            FROM cbb_seeds s JOIN seed_slots t ON s.seed = t.seed)
SELECT season, game_round, game_slot, list(team_id ORDER BY seed, team_id) AS teams
FROM ss GROUP BY season, game_round, game_slot
