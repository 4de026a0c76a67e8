-- Dirty numeric text trimmed and read as numbers; anything unreadable is 0.
SELECT entry_id,
       coalesce(TRY_CAST(trim(last_beyer) AS DOUBLE), 0) AS last_beyer,
       coalesce(TRY_CAST(trim(second_beyer) AS DOUBLE), 0) AS second_beyer,
       coalesce(TRY_CAST(trim(third_back_beyer) AS DOUBLE), 0) AS third_back_beyer,
       coalesce(TRY_CAST(trim(bris_dist) AS DOUBLE), 0) AS bris_dist,
       coalesce(TRY_CAST(trim(tomlinson_dst) AS DOUBLE), 0) AS tomlinson_dst,
       coalesce(TRY_CAST(trim(tomlinson_wet) AS DOUBLE), 0) AS tomlinson_wet,
       coalesce(TRY_CAST(trim(awd_sire) AS DOUBLE), 0) AS awd_sire,
       coalesce(TRY_CAST(trim(awd_dams_sire) AS DOUBLE), 0) AS awd_dams_sire,
       coalesce(TRY_CAST(trim(dosage_index) AS DOUBLE), 0) AS dosage_index
FROM race_entries
