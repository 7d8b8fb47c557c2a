-- Students labelled churned per observed date, and those active again within 30 days.
WITH days AS (
  SELECT day, ROW_NUMBER() OVER (ORDER BY day) AS pos
  FROM (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits)),
daily AS (
  SELECT user_id, CAST("timestamp" AS DATE) AS day, COUNT(submit) AS n_submits
  FROM submits GROUP BY 1, 2 HAVING COUNT(submit) > 0),
dd AS (SELECT daily.user_id, daily.day, days.pos FROM daily JOIN days USING (day)),
first AS (SELECT user_id, MIN(pos) AS first_pos FROM dd GROUP BY 1),
churned AS (
  SELECT d.day, f.user_id FROM days d JOIN first f ON f.first_pos <= d.pos
  WHERE NOT EXISTS (
    SELECT 1 FROM dd x WHERE x.user_id = f.user_id AND x.pos > d.pos AND x.pos <= d.pos + 14)),
per_day AS (
  SELECT c.day, COUNT(*) AS churned,
         COUNT(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM dd x WHERE x.user_id = c.user_id AND x.day > c.day AND x.day <= c.day + 30)) AS reactivated
  FROM churned c GROUP BY c.day),
counts AS (
  SELECT d.day, CASE WHEN d.pos + 14 <= (SELECT MAX(pos) FROM days) THEN COALESCE(p.churned, 0) END AS churned,
         CASE WHEN d.pos + 14 <= (SELECT MAX(pos) FROM days) AND d.day + 30 <= (SELECT MAX(day) FROM days)
              THEN COALESCE(p.reactivated, 0) END AS reactivated
  FROM days d LEFT JOIN per_day p USING (day))
SELECT day, churned, reactivated, CAST(reactivated AS DOUBLE) / NULLIF(churned, 0) AS reactivation_rate
FROM counts ORDER BY 1
