-- Churn rate per observed date, split by positive 14-day spend, over the labelled RFM table with spend.
WITH r AS (
WITH days AS (
  SELECT day, ROW_NUMBER() OVER (ORDER BY day) AS pos
  FROM (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits)),
users AS (SELECT DISTINCT user_id FROM submits),
daily AS (
  SELECT user_id, CAST("timestamp" AS DATE) AS day,
         COUNT(submit) AS n_submits, COUNT(*) FILTER (WHERE is_solved) AS n_solved
  FROM submits GROUP BY 1, 2),
dd AS (SELECT daily.*, days.pos FROM daily JOIN days USING (day)),
grid AS (SELECT u.user_id, d.day, d.pos FROM users u CROSS JOIN days d),
agg AS (
  SELECT g.day, g.user_id, g.pos,
         MAX(x.day) FILTER (WHERE x.n_submits > 0 AND x.pos <= g.pos) AS last_active,
         COALESCE(SUM(x.n_submits) FILTER (WHERE x.pos > g.pos - 14 AND x.pos <= g.pos), 0) AS s14,
         COALESCE(SUM(x.n_solved) FILTER (WHERE x.pos > g.pos - 14 AND x.pos <= g.pos), 0) AS v14,
         COALESCE(SUM(x.n_solved) FILTER (WHERE x.pos <= g.pos), 0) AS solved_total,
         COALESCE(SUM(x.n_submits) FILTER (WHERE x.pos > g.pos AND x.pos <= g.pos + 14), 0) AS ahead
  FROM grid g LEFT JOIN dd x ON x.user_id = g.user_id
  GROUP BY g.day, g.user_id, g.pos)
, pay AS (SELECT DISTINCT payment_id, user_id, CAST(paid_at AS DATE) AS pday, amount FROM payments),
spend AS (
  SELECT u.user_id, d.day,
         CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(22, 2)) AS spend_14d
  FROM (SELECT DISTINCT user_id FROM submits) u CROSS JOIN (SELECT DISTINCT day FROM days) d
  LEFT JOIN pay p ON p.user_id = u.user_id AND p.pday BETWEEN d.day - 13 AND d.day
  GROUP BY u.user_id, d.day)
SELECT a.day, a.user_id,
       date_diff('day', last_active, a.day) AS days_offline,
       CAST(s14 AS DOUBLE) / 14 AS avg_submits_14d,
       CASE WHEN s14 > 0 THEN CAST(v14 AS DOUBLE) / s14 ELSE 0.0 END AS success_rate_14d,
       CAST(solved_total AS BIGINT) AS solved_total,
       CASE WHEN ahead = 0 THEN 1 ELSE 0 END AS target_14d,
       s.spend_14d
FROM agg a JOIN spend s ON s.user_id = a.user_id AND s.day = a.day)
SELECT day, spend_14d > 0 AS paying,
       COUNT(*) FILTER (WHERE days_offline IS NOT NULL) AS joined,
       COUNT(*) FILTER (WHERE days_offline IS NOT NULL AND target_14d = 1) AS churned,
       CASE WHEN COUNT(*) FILTER (WHERE days_offline IS NOT NULL) = 0 THEN NULL
            ELSE CAST(COUNT(*) FILTER (WHERE days_offline IS NOT NULL AND target_14d = 1) AS DOUBLE)
                 / COUNT(*) FILTER (WHERE days_offline IS NOT NULL) END AS churn_rate
FROM r GROUP BY 1, 2 ORDER BY 1, 2
