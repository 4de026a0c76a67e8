-- Stated margin (the positive difference) against the score difference, relative tolerance 1e-6.
SELECT game_key, w_score - l_score AS margin,
       abs((w_score - l_score) - abs(w_score - l_score))
           <= 1e-6 * greatest(abs(w_score - l_score), abs(abs(w_score - l_score))) AS ok
FROM cbb_games
