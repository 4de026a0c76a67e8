-- Scoreboard rows with no null in the scores and ranks.
SELECT game_id, home_score, away_score, home_rank, away_rank
FROM scoreboard
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  AND home_rank IS NOT NULL AND NOT isnan(home_rank)
  AND away_rank IS NOT NULL AND NOT isnan(away_rank)
