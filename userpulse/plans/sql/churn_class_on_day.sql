-- Hard churn class from the fixed set B score on the scoring date.
WITH days AS (
  SELECT day, ROW_NUMBER() OVER (ORDER BY day) AS pos
  FROM (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits)),
users AS (SELECT DISTINCT user_id FROM submits),
daily AS (
  SELECT s.user_id, CAST(s."timestamp" AS DATE) AS day,
         COUNT(s.submit) AS n_submits,
         COUNT(*) FILTER (WHERE s.is_solved) AS n_solved,
         AVG(t.task_level) AS avg_level_task,
         MAX(t.task_level) FILTER (WHERE s.is_solved) AS max_level_task_solved,
         SUM(s.score) FILTER (WHERE s.is_solved) AS day_score
  FROM submits s JOIN tasks t ON s.task_id = t.task_id
  GROUP BY 1, 2),
dd AS (SELECT daily.*, days.pos FROM daily JOIN days USING (day)),
grid AS (SELECT u.user_id, d.day, d.pos FROM users u CROSS JOIN days d),
agg AS (
  SELECT g.day, g.user_id, g.pos,
         MAX(x.day) FILTER (WHERE x.n_submits > 0 AND x.pos <= g.pos) AS last_active,
         COUNT(x.day) FILTER (WHERE x.pos <= g.pos) AS online_days,
         COALESCE(SUM(x.n_submits) FILTER (WHERE x.pos > g.pos - 14 AND x.pos <= g.pos), 0) AS s14,
         COALESCE(SUM(x.n_solved) FILTER (WHERE x.pos > g.pos - 14 AND x.pos <= g.pos), 0) AS v14,
         COALESCE(SUM(x.n_solved) FILTER (WHERE x.pos <= g.pos), 0) AS solved_total,
         COALESCE(SUM(COALESCE(x.day_score, 0.0)) FILTER (WHERE x.pos > g.pos - 14 AND x.pos <= g.pos), 0.0) AS day_score_14,
         COALESCE(SUM(COALESCE(x.day_score, 0.0)) FILTER (WHERE x.pos <= g.pos), 0.0) AS total_score,
         COALESCE(SUM(x.n_submits) FILTER (WHERE x.pos > g.pos AND x.pos <= g.pos + 14), 0) AS ahead
  FROM grid g LEFT JOIN dd x ON x.user_id = g.user_id
  GROUP BY g.day, g.user_id, g.pos),
training AS (
  SELECT a.day, a.user_id,
         EXTRACT(day FROM a.day) / 100.0 AS month_day,
         EXTRACT(month FROM a.day) / 10.0 AS month,
         isodow(a.day) / 10.0 AS week_day,
         date_diff('day', a.last_active, a.day) AS days_offline,
         CAST(a.online_days AS BIGINT) AS online_days,
         CAST(a.online_days AS DOUBLE) / a.pos AS avg_online,
         CAST(a.pos - a.online_days AS BIGINT) AS offline_days,
         CAST(a.pos - a.online_days AS DOUBLE) / a.pos AS avg_ofline,
         CAST(a.s14 AS DOUBLE) / 14 AS avg_submits_14d,
         CASE WHEN a.s14 > 0 THEN CAST(a.v14 AS DOUBLE) / a.s14 ELSE 0.0 END AS success_rate_14d,
         CAST(a.solved_total AS BIGINT) AS solved_total,
         COALESCE(t.avg_level_task, 0.0) AS avg_level_task,
         CAST(COALESCE(t.max_level_task_solved, 0) AS INTEGER) AS max_level_task_solved,
         a.day_score_14,
         a.total_score,
         CASE WHEN a.ahead = 0 THEN 1 ELSE 0 END AS target_14d
  FROM agg a LEFT JOIN dd t ON t.user_id = a.user_id AND t.day = a.day)
, scored AS (SELECT day, user_id, CAST(0.06534785 AS DOUBLE) * month_day + CAST(-0.5257531 AS DOUBLE) * month + CAST(0.05685462 AS DOUBLE) * week_day
         + CAST(0.01856204 AS DOUBLE) * days_offline + CAST(-0.07516209 AS DOUBLE) * online_days
         + CAST(-0.64478201 AS DOUBLE) * avg_online + CAST(0.0026427 AS DOUBLE) * offline_days
         + CAST(-0.09769561 AS DOUBLE) * avg_ofline + CAST(-2.47956163 AS DOUBLE) * avg_submits_14d
         + CAST(-0.41700846 AS DOUBLE) * success_rate_14d + CAST(-0.20706006 AS DOUBLE) * solved_total
         + CAST(-0.29862989 AS DOUBLE) * avg_level_task + CAST(-0.2011549 AS DOUBLE) * max_level_task_solved
         + CAST(0.08495633 AS DOUBLE) * day_score_14 + CAST(0.18994795 AS DOUBLE) * total_score
         + CAST(-0.79502429 AS DOUBLE) AS predict_14d FROM training WHERE day = DATE '2025-01-30')
SELECT day, user_id, predict_14d, CAST(CASE WHEN predict_14d IS NULL THEN NULL WHEN predict_14d > 0 THEN 1 ELSE 0 END AS INTEGER) AS predicted_churn FROM scored
