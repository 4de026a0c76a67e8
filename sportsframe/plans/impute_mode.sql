-- Missing jockeys take the commonest jockey of the training entries (ties: smallest text).
WITH m AS (
    SELECT jockey FROM race_entries WHERE kd_place IS NOT NULL AND jockey IS NOT NULL
    GROUP BY jockey ORDER BY count(*) DESC, jockey LIMIT 1
)
SELECT entry_id, coalesce(r.jockey, (SELECT jockey FROM m)) AS jockey FROM race_entries r
