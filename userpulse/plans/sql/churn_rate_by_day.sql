-- Share of already-active users who are silent over the next 14 observed dates.
WITH days AS (
  SELECT day, ROW_NUMBER() OVER (ORDER BY day) AS pos
  FROM (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits)),
daily AS (
  SELECT user_id, CAST("timestamp" AS DATE) AS day, COUNT(submit) AS n_submits
  FROM submits GROUP BY 1, 2 HAVING COUNT(submit) > 0),
dd AS (SELECT daily.user_id, days.pos FROM daily JOIN days USING (day)),
first AS (SELECT user_id, MIN(pos) AS first_pos FROM dd GROUP BY 1),
per_day AS (
  SELECT d.day,
         COUNT(*) AS joined,
         COUNT(*) FILTER (WHERE NOT EXISTS (
             SELECT 1 FROM dd x WHERE x.user_id = f.user_id AND x.pos > d.pos AND x.pos <= d.pos + 14)) AS churned
  FROM days d JOIN first f ON f.first_pos <= d.pos
  GROUP BY d.day)
SELECT d.day, COALESCE(p.joined, 0) AS joined, COALESCE(p.churned, 0) AS churned,
       CASE WHEN COALESCE(p.joined, 0) = 0 THEN NULL ELSE CAST(p.churned AS DOUBLE) / p.joined END AS churn_rate
FROM days d LEFT JOIN per_day p USING (day)
