-- Seed number: the digits of the seed label.
SELECT season, seed, team_id,
       TRY_CAST(nullif(regexp_replace(seed, '[^0-9]', '', 'g'), '') AS INTEGER) AS seed_number
FROM cbb_seeds
