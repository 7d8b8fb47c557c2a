-- All fourteen set A features.
WITH days AS (
  SELECT day, ROW_NUMBER() OVER (ORDER BY day) AS pos
  FROM (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM submits)),
users AS (SELECT DISTINCT user_id FROM submits),
grid AS (SELECT u.user_id, d.day, d.pos FROM users u CROSS JOIN days d),
levels AS (SELECT DISTINCT task_id, task_level FROM tasks),
matched AS (
  SELECT s.user_id, CAST(s."timestamp" AS DATE) AS day, s.task_id, l.task_level, s.submit, s.score, s.is_solved
  FROM submits s LEFT JOIN levels l ON s.task_id = l.task_id),
mix_counts AS (
  SELECT g.user_id, g.day,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.submit > 0 AND m.day > g.day - 14) AS u,
         COUNT(*) FILTER (WHERE m.submit > 0 AND m.day > g.day - 14) AS a,
         COUNT(*) FILTER (WHERE m.is_solved AND m.day > g.day - 14) AS s,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.task_level = 1 AND m.day > g.day - 14) AS u1,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.task_level = 2 AND m.day > g.day - 14) AS u2,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.task_level = 3 AND m.day > g.day - 14) AS u3,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.task_level = 4 AND m.day > g.day - 14) AS u4,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.is_solved AND m.task_level = 1 AND m.day > g.day - 14) AS v1,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.is_solved AND m.task_level = 2 AND m.day > g.day - 14) AS v2,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.is_solved AND m.task_level = 3 AND m.day > g.day - 14) AS v3,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.is_solved AND m.task_level = 4 AND m.day > g.day - 14) AS v4,
         COALESCE(SUM(m.score) FILTER (WHERE m.is_solved AND m.day > g.day - 14), 0.0) AS score_w,
         COALESCE(SUM(m.score) FILTER (WHERE m.is_solved AND m.day <= g.day - 14), 0.0) AS score_p,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.submit > 0 AND m.day <= g.day - 14) AS pu,
         COUNT(*) FILTER (WHERE m.is_solved AND m.day <= g.day - 14) AS ps,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.task_level = 1 AND m.day <= g.day - 14) AS pu1,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.task_level = 2 AND m.day <= g.day - 14) AS pu2,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.task_level = 3 AND m.day <= g.day - 14) AS pu3,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.task_level = 4 AND m.day <= g.day - 14) AS pu4,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.is_solved AND m.task_level = 1 AND m.day <= g.day - 14) AS pv1,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.is_solved AND m.task_level = 2 AND m.day <= g.day - 14) AS pv2,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.is_solved AND m.task_level = 3 AND m.day <= g.day - 14) AS pv3,
         COUNT(DISTINCT m.task_id) FILTER (WHERE m.is_solved AND m.task_level = 4 AND m.day <= g.day - 14) AS pv4
  FROM grid g LEFT JOIN matched m
    ON m.user_id = g.user_id AND m.day BETWEEN g.day - 27 AND g.day
  GROUP BY g.user_id, g.day),
mix AS (
  SELECT user_id, day,
         CASE WHEN u > 0 THEN CAST(a AS DOUBLE) / u ELSE 0.0 END AS subm_p_task_14d,
         CASE WHEN u > 0 THEN CAST(s AS DOUBLE) / u ELSE 0.0 END AS solved_task_rate_14d,
         score_w / 14 AS avg_score_14d,
         score_w / 14 - score_p / 14 AS score_diff,
         CASE WHEN u > 0 THEN CAST(1 * u1 + 2 * u2 + 3 * u3 + 4 * u4 AS DOUBLE) / u ELSE 0.0 END AS avg_level_14d,
         CASE WHEN s > 0 THEN CAST(1 * v1 + 2 * v2 + 3 * v3 + 4 * v4 AS DOUBLE) / s ELSE 0.0 END AS avg_slvd_level_14d,
         CASE WHEN pu > 0 THEN CAST(1 * pu1 + 2 * pu2 + 3 * pu3 + 4 * pu4 AS DOUBLE) / pu ELSE 0.0 END AS prev_level,
         CASE WHEN ps > 0 THEN CAST(1 * pv1 + 2 * pv2 + 3 * pv3 + 4 * pv4 AS DOUBLE) / ps ELSE 0.0 END AS prev_slvd_level
  FROM mix_counts),
daily AS (
  SELECT user_id, CAST("timestamp" AS DATE) AS day,
         COUNT(submit) AS n_submits, COUNT(*) FILTER (WHERE is_solved) AS n_solved
  FROM submits GROUP BY 1, 2),
panel AS (
  SELECT g.user_id, g.day, g.pos, COALESCE(d.n_submits, 0) AS n_submits, COALESCE(d.n_solved, 0) AS n_solved
  FROM grid g LEFT JOIN daily d ON d.user_id = g.user_id AND d.day = g.day),
wins AS (
  SELECT *,
         MAX(day) FILTER (WHERE n_submits > 0) OVER w AS last_on,
         MAX(day) FILTER (WHERE n_submits = 0) OVER w AS last_off,
         COUNT(*) FILTER (WHERE n_submits > 0) OVER w AS n_on,
         COUNT(*) FILTER (WHERE n_submits = 0) OVER w AS n_off,
         SUM(n_submits) OVER (PARTITION BY user_id ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS s14,
         SUM(n_solved) OVER (PARTITION BY user_id ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS v14,
         SUM(n_solved) OVER w AS solved_total
  FROM panel
  WINDOW w AS (PARTITION BY user_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
streak AS (
  SELECT user_id, day,
         CAST(CASE WHEN isodow(day) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         CAST(COALESCE(date_diff('day', last_on, day), n_off) AS BIGINT) AS days_offline,
         CAST(COALESCE(date_diff('day', last_off, day), n_on) AS BIGINT) AS days_online,
         CAST(s14 AS DOUBLE) / 14 AS avg_submits_14d,
         CASE WHEN s14 > 0 THEN CAST(v14 AS DOUBLE) / s14 ELSE 0.0 END AS success_rate_14d,
         CAST(solved_total AS BIGINT) AS solved_total
  FROM wins),
streaks AS (
  SELECT *,
         MAX(days_offline) OVER w AS max_days_off,
         MAX(days_online) OVER w AS max_days_on
  FROM streak
  WINDOW w AS (PARTITION BY user_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
set_a AS (
  SELECT s.day, s.user_id, s.is_weekend, s.days_offline, s.max_days_off, s.days_online, s.max_days_on,
         s.avg_submits_14d, s.success_rate_14d, s.solved_total,
         m.subm_p_task_14d, m.solved_task_rate_14d, m.avg_score_14d, m.score_diff, m.avg_level_14d,
         m.avg_slvd_level_14d, m.prev_level, m.prev_slvd_level
  FROM streaks s JOIN mix m USING (user_id, day))
SELECT day, user_id, is_weekend, days_offline, max_days_off, days_online, max_days_on, avg_submits_14d, success_rate_14d, solved_total, subm_p_task_14d, solved_task_rate_14d, avg_score_14d, score_diff, avg_level_14d, avg_slvd_level_14d FROM set_a
