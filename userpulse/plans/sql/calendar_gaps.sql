-- Dates between the first and last day with no attempt.
WITH bounds AS (SELECT MIN(CAST("timestamp" AS DATE)) AS lo, MAX(CAST("timestamp" AS DATE)) AS hi FROM submits)
SELECT CAST(g.d AS DATE) AS day
FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS g(d)
WHERE NOT EXISTS (SELECT 1 FROM submits s WHERE CAST(s."timestamp" AS DATE) = CAST(g.d AS DATE))
