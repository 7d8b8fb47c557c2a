-- Mean attempts over the last 14 observed panel rows actually present.
WITH days AS (
  SELECT day, ROW_NUMBER() OVER (ORDER BY day) AS pos
  FROM (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits)),
users AS (SELECT DISTINCT user_id FROM submits),
daily AS (SELECT user_id, CAST("timestamp" AS DATE) AS day, COUNT(submit) AS n_submits FROM submits GROUP BY 1, 2),
dd AS (SELECT daily.*, days.pos FROM daily JOIN days USING (day)),
grid AS (SELECT u.user_id, d.day, d.pos FROM users u CROSS JOIN days d)
SELECT g.day, g.user_id,
       CAST(COALESCE(SUM(x.n_submits) FILTER (WHERE x.pos > g.pos - 14 AND x.pos <= g.pos), 0) AS DOUBLE)
         / LEAST(14, g.pos) AS avg_submits_avail
FROM grid g LEFT JOIN dd x ON x.user_id = g.user_id
GROUP BY g.day, g.user_id, g.pos
