-- RFM table on the continuous calendar with positive attempt counts; label over the next 14 dates.
WITH bounds AS (SELECT MIN(CAST("timestamp" AS DATE)) AS lo, MAX(CAST("timestamp" AS DATE)) AS hi FROM submits),
days AS (
  SELECT CAST(g.d AS DATE) AS day, date_diff('day', bounds.lo, CAST(g.d AS DATE)) AS pos
  FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS g(d)),
users AS (SELECT DISTINCT user_id FROM submits),
daily AS (
  SELECT user_id, CAST("timestamp" AS DATE) AS day,
         COUNT(*) FILTER (WHERE submit > 0) AS n_submits, COUNT(*) FILTER (WHERE is_solved) AS n_solved
  FROM submits GROUP BY 1, 2),
dd AS (SELECT daily.*, days.pos FROM daily JOIN days USING (day)),
grid AS (SELECT u.user_id, d.day, d.pos FROM users u CROSS JOIN days d),
agg AS (
  SELECT g.day, g.user_id,
         MAX(x.day) FILTER (WHERE x.n_submits > 0 AND x.pos <= g.pos) AS last_active,
         COALESCE(SUM(x.n_submits) FILTER (WHERE x.pos > g.pos - 14 AND x.pos <= g.pos), 0) AS s14,
         COALESCE(SUM(x.n_solved) FILTER (WHERE x.pos > g.pos - 14 AND x.pos <= g.pos), 0) AS v14,
         COALESCE(SUM(x.n_solved) FILTER (WHERE x.pos <= g.pos), 0) AS solved_total,
         COALESCE(SUM(x.n_submits) FILTER (WHERE x.pos > g.pos + 0 AND x.pos <= g.pos + 14), 0) AS ahead
  FROM grid g LEFT JOIN dd x ON x.user_id = g.user_id
  GROUP BY g.day, g.user_id)
SELECT day, user_id,
       date_diff('day', last_active, day) AS days_offline,
       CAST(s14 AS DOUBLE) / 14 AS avg_submits_14d,
       CASE WHEN s14 > 0 THEN CAST(v14 AS DOUBLE) / s14 ELSE 0.0 END AS success_rate_14d,
       CAST(solved_total AS BIGINT) AS solved_total,
       CASE WHEN ahead = 0 THEN 1 ELSE 0 END AS target_14d
FROM agg
