-- Sorted-order codes of roof, surface and referee; null is -1.
WITH r AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT roof AS v FROM schedules WHERE roof IS NOT NULL)),
     s AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT surface AS v FROM schedules WHERE surface IS NOT NULL)),
     f AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS c FROM (SELECT DISTINCT referee AS v FROM schedules WHERE referee IS NOT NULL))
SELECT g.game_id, coalesce(r.c, -1) AS roof_code, coalesce(s.c, -1) AS surface_code,
       coalesce(f.c, -1) AS referee_code
FROM schedules g LEFT JOIN r ON g.roof = r.v LEFT JOIN s ON g.surface = s.v
LEFT JOIN f ON g.referee = f.v
