-- Churn rate per observed date when the label looks 7, 14 or 28 observed dates ahead.
WITH days AS (
  SELECT day, ROW_NUMBER() OVER (ORDER BY day) AS pos
  FROM (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits)),
daily AS (
  SELECT user_id, CAST("timestamp" AS DATE) AS day FROM submits GROUP BY 1, 2 HAVING COUNT(submit) > 0),
dd AS (SELECT daily.user_id, days.pos FROM daily JOIN days USING (day)),
first AS (SELECT user_id, MIN(pos) AS first_pos FROM dd GROUP BY 1),
nxt AS (
  SELECT d.day, f.user_id,
         (SELECT MIN(x.pos) FROM dd x WHERE x.user_id = f.user_id AND x.pos > d.pos) - d.pos AS gap
  FROM days d JOIN first f ON f.first_pos <= d.pos),
per_day AS (
  SELECT day, COUNT(*) AS joined,
         COUNT(*) FILTER (WHERE gap IS NULL OR gap > 7) AS churned_7,
         COUNT(*) FILTER (WHERE gap IS NULL OR gap > 14) AS churned_14,
         COUNT(*) FILTER (WHERE gap IS NULL OR gap > 28) AS churned_28
  FROM nxt GROUP BY day),
counts AS (
  SELECT d.day, COALESCE(p.joined, 0) AS joined, MAX(d.pos) OVER () - d.pos AS ahead,
         CASE WHEN ahead >= 7 THEN COALESCE(p.churned_7, 0) END AS churned_7,
         CASE WHEN ahead >= 14 THEN COALESCE(p.churned_14, 0) END AS churned_14,
         CASE WHEN ahead >= 28 THEN COALESCE(p.churned_28, 0) END AS churned_28
  FROM days d LEFT JOIN per_day p USING (day))
SELECT day, joined, churned_7, churned_14, churned_28,
       CAST(churned_7 AS DOUBLE) / NULLIF(joined, 0) AS churn_rate_7,
       CAST(churned_14 AS DOUBLE) / NULLIF(joined, 0) AS churn_rate_14,
       CAST(churned_28 AS DOUBLE) / NULLIF(joined, 0) AS churn_rate_28
FROM counts ORDER BY 1
