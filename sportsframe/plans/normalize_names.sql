-- Name columns of race entries in lower case with each white-space run as one '_' (no trimming).
SELECT entry_id,
       regexp_replace(lower(horse), '\s+', '_', 'g') AS horse,
       regexp_replace(lower(trainer), '\s+', '_', 'g') AS trainer,
       regexp_replace(lower(jockey), '\s+', '_', 'g') AS jockey,
       regexp_replace(lower(sire), '\s+', '_', 'g') AS sire,
       regexp_replace(lower(dam), '\s+', '_', 'g') AS dam,
       regexp_replace(lower(dams_sire), '\s+', '_', 'g') AS dams_sire
FROM race_entries
