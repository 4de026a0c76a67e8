-- Past entries and the upcoming field with a split tag.
SELECT entry_id, CASE WHEN kd_place IS NULL THEN 'predict' ELSE 'train' END AS split, kd_place
FROM race_entries
