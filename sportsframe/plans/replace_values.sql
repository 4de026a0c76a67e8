-- 'NA' and empty cells of the race text columns become null; n_replaced counts them per row.
SELECT entry_id,
       CASE WHEN last_beyer IN ('NA', '') THEN NULL ELSE last_beyer END AS last_beyer,
       CASE WHEN second_beyer IN ('NA', '') THEN NULL ELSE second_beyer END AS second_beyer,
       CASE WHEN bris_dist IN ('NA', '') THEN NULL ELSE bris_dist END AS bris_dist,
       (coalesce(race_name IN ('NA', ''), false)::int + coalesce(horse IN ('NA', ''), false)::int
        + coalesce(trainer IN ('NA', ''), false)::int + coalesce(jockey IN ('NA', ''), false)::int
        + coalesce(sire IN ('NA', ''), false)::int + coalesce(dam IN ('NA', ''), false)::int
        + coalesce(dams_sire IN ('NA', ''), false)::int
        + coalesce(morning_line IN ('NA', ''), false)::int
        + coalesce(last_prep_finish IN ('NA', ''), false)::int
        + coalesce(last_beyer IN ('NA', ''), false)::int
        + coalesce(second_beyer IN ('NA', ''), false)::int
        + coalesce(third_back_beyer IN ('NA', ''), false)::int
        + coalesce(bris_dist IN ('NA', ''), false)::int
        + coalesce(tomlinson_dst IN ('NA', ''), false)::int
        + coalesce(tomlinson_wet IN ('NA', ''), false)::int
        + coalesce(awd_sire IN ('NA', ''), false)::int
        + coalesce(awd_dams_sire IN ('NA', ''), false)::int
        + coalesce(dosage_index IN ('NA', ''), false)::int)::INTEGER AS n_replaced
FROM race_entries
