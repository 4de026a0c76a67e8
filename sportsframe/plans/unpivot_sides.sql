-- Winner's and loser's view of each college game.
SELECT game_key, 'W' AS side, w_team_id AS team_id, l_team_id AS opponent_id,
       w_score AS score, l_score AS opp_score, 1 AS won FROM cbb_games
UNION ALL
SELECT game_key, 'L', l_team_id, w_team_id, l_score, w_score, 0 FROM cbb_games
