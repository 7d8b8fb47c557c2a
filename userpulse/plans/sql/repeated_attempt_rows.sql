-- Rows, distinct rows and repeats per date.
WITH d AS (SELECT DISTINCT * FROM submits)
SELECT a.day, a.rows, b.distinct_rows, a.rows - b.distinct_rows AS repeats
FROM (SELECT CAST("timestamp" AS DATE) AS day, COUNT(*) AS rows FROM submits GROUP BY 1) a
JOIN (SELECT CAST("timestamp" AS DATE) AS day, COUNT(*) AS distinct_rows FROM d GROUP BY 1) b USING (day)
